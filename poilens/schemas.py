"""Schemas of the tables and files the jobs read and write."""

from pyspark.sql import types as T

# One amenity record: one version of one map node.
AMENITY = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("amenity", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
])

# A labelled restaurant as written by the labelling job.
LABELLED_RESTAURANT = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("amenity", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_franchise", T.BooleanType()),
])

# A labelled point in a headerless text export, typed.
POINT = T.StructType([
    T.StructField("node_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("is_franchise", T.BooleanType()),
])

# The same four fields as the older exports store them: positional text.
POINT_TEXT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.StringType()),
    T.StructField("lon", T.StringType()),
    T.StructField("is_franchise", T.StringType()),
])

# A saved chain-name list entry.
NAME_ENTRY = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("name", T.StringType()),
])

# The input files of the proximity map: ranked listings, and amenities with their group.
RANKED_LISTING = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("rank", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])
GROUPED_AMENITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("amenity", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])
