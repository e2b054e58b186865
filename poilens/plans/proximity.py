"""What lies near lodging listings, and how crowded restaurants are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poilens.functions.geo import mercator_x, mercator_y, valid_coordinates
from poilens.functions.labels import brand_label
from poilens.operators import neighbors as nb
from poilens.operators import proximity as px
from poilens.operators.counting import sums_within_radius
from poilens.operators.groups import dense_clusters, greedy_groups, same_places
from poilens.operators.history import node_changes, restaurant_periods, with_chain_share
from poilens.operators.labeling import compared_name
from poilens.operators.ordering import ordered_index
from poilens.operators.prepare import RESTAURANT_KINDS, current_rows
from poilens.operators.sketches import add_sketches, estimated_names
from poilens.plans.common import amenities, restaurants
from poilens.schemas import GROUPED_AMENITY, RANKED_LISTING
from poilens.session import materialize, scratch_path
from poilens.sources import files
from poilens.sources.tables import load_table

# The groups counted around each listing.
MIX_GROUPS = ("sustenance", "transportation", "parking", "tourism")


def _listings(spark, data_dir) -> DataFrame:
    return load_table(spark, data_dir, "listings")


def _current_amenities(spark, data_dir) -> DataFrame:
    """Current row of every node with valid coordinates, any category."""
    cur = current_rows(amenities(spark, data_dir), "name", "lat", "lon")
    return cur.filter(valid_coordinates())


def _valid_restaurants(spark, data_dir, *cols) -> DataFrame:
    return restaurants(spark, data_dir, "lat", "lon", *cols).filter(valid_coordinates())


def _listing_points(spark, data_dir) -> DataFrame:
    ls = (_listings(spark, data_dir).dropDuplicates(["listing_id"])
          .filter(valid_coordinates("latitude", "longitude")))
    return ls.select("listing_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings ready for proximity work: one per id, usable coordinates, tidy neighbourhood."""
    return px.clean_listings(_listings(spark, data_dir), load_table(spark, data_dir, "neighbourhoods"))


def _with_anchor_distance(spark, data_dir) -> DataFrame:
    anchor = px.top_anchor(_listings(spark, data_dir))
    cur = _current_amenities(spark, data_dir)
    if anchor is None:
        return cur.withColumn("distance_km", F.lit(None).cast("double")).limit(0)
    _, lat, lon = anchor
    return px.distance_from(cur, lat, lon)


def distance_from_top_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance from the top-ranked listing to every current amenity."""
    return _with_anchor_distance(spark, data_dir).select(
        "node_id", "amenity", "name", "lat", "lon", "distance_km")


def amenities_near_top_listing(spark: SparkSession, data_dir: str, radius_km: float = 3.0) -> DataFrame:
    """Current amenities within ``radius_km`` of the top-ranked listing."""
    near = _with_anchor_distance(spark, data_dir).filter(F.col("distance_km") <= F.lit(radius_km))
    near = px.with_groups(near, load_table(spark, data_dir, "amenity_groups"))
    return near.select("node_id", "amenity", "amenity_group", "name", "lat", "lon", "distance_km")


def distance_rings(spark: SparkSession, data_dir: str, radii_m=(200, 500, 1000)) -> DataFrame:
    """Smallest of the rings around the top listing that holds each amenity."""
    d = _with_anchor_distance(spark, data_dir)
    kept = d.filter(F.col("distance_km") * 1000.0 <= F.lit(float(max(radii_m))))
    return kept.select("node_id", "distance_km",
                       px.distance_ring(F.col("distance_km"), radii_m).alias("ring_m"))


def annotate_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caption and colour of each amenity near the top listing."""
    near = amenities_near_top_listing(spark, data_dir)
    return px.annotate(near).select("node_id", "lat", "lon", "caption", "color")


def rank_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings ranked by score, with captions and colours."""
    return px.rank_listings(_listings(spark, data_dir))


def _markers(spark, data_dir) -> DataFrame:
    homes = rank_listings(spark, data_dir).select(
        F.lit("listing").alias("kind"), F.col("listing_id").alias("id"),
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "caption", "color")
    near = annotate_amenities(spark, data_dir).select(
        F.lit("amenity").alias("kind"), F.col("node_id").alias("id"), "lat", "lon", "caption", "color")
    return homes.unionByName(near)


def marker_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """All map markers: ranked listings plus amenities near the top listing.

    The table is written to ``output`` (Parquet) and returned as read back.
    """
    output = output or scratch_path(spark, "markers")
    _markers(spark, data_dir).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def cluster_markers(spark: SparkSession, data_dir: str, zooms=(15,), cell_px: int = 80) -> DataFrame:
    """Marker clusters per zoom level, with size and centre."""
    return px.cluster_markers(_markers(spark, data_dir), zooms, cell_px)


def _food_amenities(spark, data_dir) -> DataFrame:
    cur = px.with_groups(_current_amenities(spark, data_dir), load_table(spark, data_dir, "amenity_groups"))
    return cur.filter(F.col("amenity_group") == F.lit("sustenance"))


def top_listing_amenity_pairs(spark: SparkSession, data_dir: str, n: int = 10,
                              radius_km: float = 3.0) -> DataFrame:
    """Pairs of a top-``n`` listing and a food amenity within ``radius_km``."""
    anchors = (px.top_listings(_listings(spark, data_dir), n)
               .select("listing_id", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    pairs = nb.within_radius(_food_amenities(spark, data_dir), anchors, radius_km,
                             point_id="node_id", anchor_id="listing_id")
    return pairs.select("listing_id", "node_id", "distance_km")


def amenity_mix_near_listings(spark: SparkSession, data_dir: str, radius_km: float = 0.2) -> DataFrame:
    """Food, transport, parking and tourism amenities within walking distance of every listing."""
    cur = px.with_groups(_current_amenities(spark, data_dir), load_table(spark, data_dir, "amenity_groups"))
    cur = cur.filter(F.col("amenity_group").isin(*MIX_GROUPS))
    points = cur.select("lat", "lon", *[F.when(F.col("amenity_group") == g, 1).otherwise(0).alias(g) for g in MIX_GROUPS])
    counts = _sums_near_listings(_listing_points(spark, data_dir), points, radius_km, MIX_GROUPS)
    return counts.select("listing_id", *MIX_GROUPS)


def _sums_near_listings(homes: DataFrame, points: DataFrame, radius_km: float, sums) -> DataFrame:
    """`homes` with the sums of the points around each; 0 where nothing is near."""
    return sums_within_radius(materialize(points), materialize(homes), radius_km, list(sums), empty=True)


def _restaurants_near_listings(spark, data_dir, homes: DataFrame, radius_km: float) -> DataFrame:
    points = _valid_restaurants(spark, data_dir).select(
        "lat", "lon", F.col("is_franchise").cast("int").alias("chains"), (~F.col("is_franchise")).cast("int").alias("independents"))
    return _sums_near_listings(homes, points, radius_km, ("chains", "independents"))


def listing_chain_exposure(spark: SparkSession, data_dir: str, radius_km: float = 0.5) -> DataFrame:
    """Chain and independent restaurants around every listing, and the chain share."""
    counts = _restaurants_near_listings(spark, data_dir, _listing_points(spark, data_dir), radius_km)
    return with_chain_share(counts).select("listing_id", "chains", "independents", "chain_share")


def listing_surroundings_when_scraped(spark: SparkSession, data_dir: str, radius_km: float = 0.5) -> DataFrame:
    """Chains and independents that stood around every listing at the time it was scraped.

    Every period in which a restaurant held adds one at its start and takes it away at
    its end, so a listing's sum over all changes up to its time counts those that stood."""
    periods = restaurant_periods(node_changes(amenities(spark, data_dir), load_table(spark, data_dir, "amenity_deletions")))
    homes = materialize(_listings(spark, data_dir).dropDuplicates(["listing_id"]).filter(valid_coordinates("latitude", "longitude"))
                        .select("listing_id", "scraped_at", "score", "price", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                                F.unix_micros("scraped_at").alias("time")))
    steps = F.array(F.struct(F.unix_micros("valid_from").alias("time"), F.lit(1).alias("step")), F.struct(F.unix_micros("valid_to").alias("time"), F.lit(-1).alias("step")))
    changes = periods.filter(valid_coordinates()).select("lat", "lon", "is_franchise", F.inline(steps)).filter("time is not null").select(
        "lat", "lon", "time", *[F.when(kind, F.col("step")).otherwise(0).alias(c) for c, kind in (("chains", F.col("is_franchise")), ("independents", ~F.col("is_franchise")))])
    counts = sums_within_radius(materialize(changes), homes, radius_km, ["chains", "independents"], until="time", empty=True)
    return counts.select("listing_id", "scraped_at", "score", "price", "chains", "independents")


def _map_markers(spark, data_dir, zoom: int) -> DataFrame:
    """The rows of the marker table in the order in which the map adds them, with pixel places."""
    homes = rank_listings(spark, data_dir).select(F.lit(0).alias("layer"), F.col("rank").cast("bigint").alias("turn"), F.lit("listing").alias("kind"),
                                                  F.col("listing_id").alias("id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    near = annotate_amenities(spark, data_dir).select(F.lit(1).alias("layer"), F.col("node_id").alias("turn"), F.lit("amenity").alias("kind"),
                                                      F.col("node_id").alias("id"), "lat", "lon")
    ordered = ordered_index(homes.unionByName(near), [], ["layer", "turn"], "place")
    return ordered.select("place", "kind", "id", "lat", "lon", mercator_x("lon", zoom).alias("x"), mercator_y("lat", zoom).alias("y"))


def greedy_marker_clusters(spark: SparkSession, data_dir: str, zoom: int = 15, radius_px: float = 80.0) -> DataFrame:
    """Marker clusters as the interactive map forms them, marker by marker."""
    markers = materialize(_map_markers(spark, data_dir, zoom))
    groups = greedy_groups(markers, radius_px).join(markers.select("place", "lat", "lon"), "place")
    sizes = groups.groupBy(F.col("first").alias("place")).agg(F.count(F.lit(1)).alias("size"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    return sizes.join(markers.select("place", "kind", "id"), "place").select("kind", "id", "size", "lat", "lon")


def _placed_restaurants(spark, data_dir) -> DataFrame:
    return _valid_restaurants(spark, data_dir).filter("not (lat = 0 and lon = 0)")


def restaurant_clusters(spark: SparkSession, data_dir: str, radius_km: float = 0.1, min_points: int = 10, output: str | None = None) -> DataFrame:
    """Dense areas of restaurants, with their size, chains and centre.

    Every clustered restaurant is written with its cluster to ``output`` (Parquet, a
    new folder), by default in the shared scratch folder."""
    rest = materialize(_placed_restaurants(spark, data_dir).select("node_id", "is_franchise", "lat", "lon"))
    members = dense_clusters(rest, radius_km, min_points)
    output = output or scratch_path(spark, "restaurant-clusters")
    members.write.parquet(output)
    found = spark.read.schema(members.schema).parquet(output).join(rest, "node_id").groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("restaurants"), F.count_if("is_franchise").alias("chains"), F.avg("lat").alias("lat"), F.avg("lon").alias("lon"))
    return found.select("cluster_id", "restaurants", "chains", (F.col("chains") / F.col("restaurants")).alias("chain_share"), "lat", "lon")


def duplicate_restaurants(spark: SparkSession, data_dir: str, radius_km: float = 0.03, output: str | None = None) -> DataFrame:
    """Restaurants that were mapped more than once, with the one that is kept.

    The cleaned restaurants, one row per place, are written to ``output`` (Parquet, a
    new folder), by default in the shared scratch folder. Those without a name or
    usable coordinates are no copies and are kept."""
    rest = materialize(restaurants(spark, data_dir, "lat", "lon"))
    named = rest.filter(valid_coordinates() & ~((F.col("lat") == 0) & (F.col("lon") == 0))).select("node_id", compared_name("name").alias("name"), "lat", "lon")
    places = same_places(named.filter("name != ''"), radius_km)
    copies = places.join(places.groupBy("kept_node_id").agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1"), "kept_node_id")
    copies = materialize(copies.select("node_id", "kept_node_id", "copies"))
    output = output or scratch_path(spark, "unique-restaurants")
    rest.join(copies.filter("node_id != kept_node_id"), "node_id", "left_anti").write.parquet(output)
    return copies


def lodging_area_comparison(spark: SparkSession, data_dir: str, radius_km: float = 0.5) -> DataFrame:
    """Per neighbourhood: its listings, their mean score and median price, and the restaurants around them.

    A listing belongs to the neighbourhood that its text names, outer spaces and
    case aside; of several spelled alike, to the first in code point order.
    """
    hoods = load_table(spark, data_dir, "neighbourhoods").select("neighbourhood")
    known = hoods.groupBy(F.lower(F.trim("neighbourhood")).alias("spelling")).agg(F.min("neighbourhood").alias("area"))
    usable = [F.when(~F.isnan(c), F.col(c)).alias(c) for c in ("score", "price")]
    homes = (_listings(spark, data_dir).dropDuplicates(["listing_id"]).filter(valid_coordinates("latitude", "longitude"))
             .withColumn("spelling", F.lower(F.trim("neighbourhood"))).join(known, "spelling")
             .select("area", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), *usable))
    counts = _restaurants_near_listings(spark, data_dir, homes, radius_km)
    both = F.col("chains") + F.col("independents")
    areas = counts.groupBy(F.col("area").alias("neighbourhood")).agg(
        F.count(F.lit(1)).alias("listings"), F.avg("score").alias("mean_score"), F.median("price").alias("median_price"),
        F.avg(both).alias("mean_restaurants"), F.try_divide(F.sum("chains"), F.sum(both)).alias("chain_share"))
    return hoods.join(areas, "neighbourhood", "left").select(
        "neighbourhood", F.coalesce("listings", F.lit(0)).cast("bigint").alias("listings"),
        "mean_score", "median_price", "mean_restaurants", "chain_share")


def proximity_input_files(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the two input files of the proximity map and return what reads back.

    ``output/listings`` holds the ranked listings as CSV with a header row,
    ``output/amenities`` the current amenities as JSON lines, with their group in
    place of the category. ``output`` is a new folder, by default in the shared
    scratch folder.
    """
    output = output or scratch_path(spark, "proximity-input")
    usable = px.rankable_listings(_listings(spark, data_dir)).filter(~F.isnan("score"))
    ranked = ordered_index(usable, [], [F.col("score").desc(), F.col("listing_id").asc()], "place")
    files.write_points(ranked.select(F.col("listing_id").alias("id"), (F.col("place") + 1).alias("rank"), "name",
                                     F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), f"{output}/listings", header=True)
    grouped = px.with_groups(_current_amenities(spark, data_dir), load_table(spark, data_dir, "amenity_groups"))
    files.write_pois(grouped.select(F.col("node_id").alias("id"), F.col("amenity_group").alias("amenity"), "name", "lat", "lon"), f"{output}/amenities")
    homes = files.read_points(spark, f"{output}/listings", RANKED_LISTING, header=True)
    around = files.read_pois(spark, f"{output}/amenities", GROUPED_AMENITY)
    both = homes.select(F.lit("listing").alias("kind"), "*").unionByName(around.select(F.lit("amenity").alias("kind"), "*"), allowMissingColumns=True)
    return both.select("kind", "id", "rank", "amenity", "name", "lat", "lon")


def nearest_chain_per_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closest chain restaurant to every listing, and its distance."""
    chains = _valid_restaurants(spark, data_dir).filter(F.col("is_franchise"))
    found = nb.nearest_neighbours(_listing_points(spark, data_dir), chains.select("node_id", "name", "lat", "lon"),
                                  1, query_id="listing_id", ref_id="node_id", ref_cols=("name",))
    return found.select("listing_id", "node_id", "name", F.col("distance").alias("distance_km"))


def restaurant_neighbour_counts(spark: SparkSession, data_dir: str, radius_km: float = 0.5) -> DataFrame:
    """Other restaurants, and other chains, within ``radius_km`` of every restaurant."""
    rest = materialize(_valid_restaurants(spark, data_dir).select("node_id", "is_franchise", "lat", "lon"))
    points = rest.select("lat", "lon", F.lit(1).alias("_n"), F.col("is_franchise").cast("int").alias("_c"))
    out = sums_within_radius(points, rest, radius_km, ["_n", "_c"])
    own = F.when(F.col("is_franchise"), 1).otherwise(0)
    return out.select("node_id", "is_franchise",
                      (F.col("_n") - 1).cast("bigint").alias("neighbours"),
                      (F.col("_c") - own).cast("bigint").alias("chain_neighbours"))


def nearest_neighbour_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and largest distance to the nearest other restaurant of the same class."""
    rest = _valid_restaurants(spark, data_dir).select("node_id", "is_franchise", "lat", "lon")
    found = _nn_same_class(rest)
    return (found.groupBy("is_franchise")
                 .agg(F.count(F.lit(1)).alias("points"), F.avg("distance").alias("mean_nn_km"),
                      F.max("distance").alias("max_nn_km")))


def _nn_same_class(rest: DataFrame) -> DataFrame:
    refs = rest.withColumnRenamed("node_id", "ref_node")
    found = nb.nearest_neighbours(rest, refs, 1,
                                  query_id="node_id", ref_id="ref_node",
                                  group_cols=("is_franchise",), exclude_self=True)
    return found.join(rest.select("node_id", "is_franchise"), "node_id")


def neighbourhood_restaurant_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains and independents per neighbourhood, by nearest neighbourhood centre."""
    hoods = load_table(spark, data_dir, "neighbourhoods").select("neighbourhood", "lat", "lon")
    rest = _valid_restaurants(spark, data_dir).select("node_id", "is_franchise", "lat", "lon")
    found = nb.nearest_neighbours(rest, hoods, 1, query_id="node_id", ref_id="neighbourhood")
    counted = (found.join(rest.select("node_id", "is_franchise"), "node_id")
                    .groupBy("neighbourhood")
                    .agg(F.count(F.when(F.col("is_franchise"), 1)).alias("chains"),
                         F.count(F.when(~F.col("is_franchise"), 1)).alias("independents")))
    out = hoods.select("neighbourhood").join(counted, "neighbourhood", "left")
    chains = F.coalesce(F.col("chains"), F.lit(0)).cast("bigint")
    indep = F.coalesce(F.col("independents"), F.lit(0)).cast("bigint")
    return out.select("neighbourhood", chains.alias("chains"), indep.alias("independents"),
                      F.when(chains + indep > 0, chains / (chains + indep)).alias("chain_share"))


def distinct_names_by_area_month(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Estimated different restaurant names per neighbourhood and month, and over all of either.

    The estimates can be merged: they are stored in ``output`` (a folder, by default in
    the shared scratch folder), to which :func:`add_sketches` adds later records."""
    records = (amenities(spark, data_dir).filter(F.col("amenity").isin(*RESTAURANT_KINDS) & F.col("name").isNotNull() & valid_coordinates())
               .select(F.lower("name").alias("name"), brand_label().alias("is_franchise"), "lat", "lon",
                       F.trunc(F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86_400).cast("int")), "month").alias("month")))
    places = records.select("lat", "lon").distinct().select(F.struct("lat", "lon").alias("at"), "lat", "lon")
    areas = nb.nearest_neighbours(places, load_table(spark, data_dir, "neighbourhoods"), 1, query_id="at", ref_id="neighbourhood")
    placed = records.join(areas.select("at.lat", "at.lon", "neighbourhood"), ["lat", "lon"])
    output = output or scratch_path(spark, "name-sketches")
    add_sketches(placed, ["neighbourhood", "month"], output)
    return estimated_names(spark, output, ["neighbourhood", "month"])
