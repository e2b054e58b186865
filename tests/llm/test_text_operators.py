"""The text operators on small tables, held against plain Python versions.

All texts, addresses and numbers here are made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from poilens.llm import (compression_classifier, decontamination, labelled_pages, mixing, near_duplicates, page_text,
                         personal_data, quality_rules, sharding, substring_dedup, token_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_words bigint, shard string"


def _texts(seed: int = 1) -> list[str | None]:
    draw = random.Random(seed)
    words = [f"w{i}é" if i % 7 == 0 else f"w{i}" for i in range(300)]

    def text(n: int) -> str:
        return "".join(w + draw.choice((" ", " ", " ", "\n", "\t", "  ")) for w in draw.choices(words, k=n))

    passage = text(50)
    out: list[str | None] = [None, "", "  \n", "one", "one two", "ONE two", "x " * 400]
    base = text(120)
    for i in range(12):  # near copies of one text, one word changed
        changed = base.split(" ")
        changed[5 * i] = f"new{i}"
        out.append(" ".join(changed))
    out += [base, base, base.upper()]
    out += [text(n) + passage + text(n) for n in (0, 3, 40, 200)]
    out += [text(n) for n in (34, 35, 36, 80, 3000)]
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    found = [(i, t, ("en", None, "fr")[i % 3], ("a", "b", None, "c")[i % 4], -1, "s") for i, t in enumerate(_texts())]
    return found + [found[-1], found[-1], (None, "a row without an id", "en", "a", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("texts"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def _key(row: tuple) -> tuple:
    return tuple((v is None, v) for v in row)


def test_quality_counts_equal_plain_counts(docs):
    def plain(text: str | None) -> tuple:
        words, seen, repeated = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                repeated += line in seen
                seen.add(line)
        runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        covered = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), repeated, len(covered)

    for row in quality_rules.count_texts(docs).collect():
        c = row["counts"]
        assert (c.n_words, c.word_chars, c.n_dup_lines, c.n_repeat_words) == plain(row["text"])


def test_quality_limits_follow_the_group(spark):
    """A share of symbols that is usual in one source is rejected in another."""
    draw = random.Random(3)

    def text(symbols: int) -> str:
        return " ".join(f"{draw.random():.9f}"[2:] + "#" * (i < symbols) for i in range(60))

    rows = [(i, text(0), "en", "plain") for i in range(150)] + [(i, text(draw.randint(40, 60)), "en", "code") for i in range(150, 300)]
    rows += [(300, text(60), "en", "plain")]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert kept == set(range(300))


def test_the_spread_of_a_group_decides(spark):
    """Where some texts are tables, further ones are kept; among plain texts they are not. The texts are made up."""
    draw = random.Random(4)

    def text(symbols: int) -> str:
        return " ".join(f"{draw.random():.9f}"[2:] + "#" * (i < symbols) for i in range(60))

    rows = [(i, text(0 if i % 5 < 3 else draw.randint(20, 50)), "en", "mixed") for i in range(200)]
    rows += [(i, text(0), "en", "plain") for i in range(200, 400)] + [(400, text(60), "en", "mixed"), (401, text(60), "en", "plain")]
    kept = {r.doc_id for r in quality_rules.keep_good(spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert kept == set(range(401))


def test_passages_equal_brute_force(docs, rows):
    texts = [r[1] for r in rows]
    runs = Counter(tuple(w[i : i + 35]) for w in ((t or "").split() for t in texts) for i in range(len(w) - 34))
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        gone = {i + k for i in range(len(words) - 34) if runs[tuple(words[i : i + 35])] > 1 for k in range(35)}
        expected.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = substring_dedup.remove_passages(docs.select("doc_id", "text"), keep=["doc_id"]).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert sorted(map(tuple, got), key=_key) == sorted(expected, key=_key)


def _groups(rows: list[tuple], size: int, percent: int) -> list[int]:
    sets = []
    for row in rows:
        words = WORD.findall((row[1] or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()})
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                group = [group[j] if g == group[i] else g for g in group]
    return group


def test_near_duplicates_equal_all_pairs(spark, folder, rows):
    group, first = _groups(rows, 3, 90), {}
    for g, row in zip(group, rows, strict=True):
        if row[0] is not None:
            first[g] = min(first.get(g, row[0]), row[0])
    got = near_duplicates.group_documents(spark, folder).collect()
    expected = [(row[0], first.get(g)) for g, row in zip(group, rows, strict=True)]
    assert sorted(((r.doc_id, r.component_id) for r in got), key=_key) == sorted(expected, key=_key)


def test_frequent_shingles_lose_no_link(docs, rows, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FREQUENT", 2)
    kept = near_duplicates.keep_one_of_each(docs)
    without_words = sum(not WORD.search(r[1] or "") for r in rows)
    groups = {g for g, r in zip(_groups(rows, 5, 80), rows, strict=True) if WORD.search(r[1] or "")}
    assert kept.columns == docs.columns and kept.count() == len(groups) + without_words


def test_sketches_never_exceed_the_difference():
    rng = np.random.default_rng(5)
    for n, m, common in [(1, 1, 0), (1, 1, 1), (120, 150, 110), (3000, 3300, 2900), (1000, 5000, 900)]:
        both = rng.integers(0, 2**64, n + m - common, dtype=np.uint64)
        x, y = both[:n], both[n - common :]
        apart = near_duplicates.least_apart(near_duplicates.sketch(x), near_duplicates.sketch(y))
        assert apart <= n + m - 2 * common
        assert apart % 2 == (n + m) % 2


def test_components_of_a_long_chain(spark):
    chain = list(range(200))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame(list(zip(chain, chain[1:], strict=False)) + [(500, 501)], "a bigint, b bigint")
    found = {r.node: r.root for r in near_duplicates.components(links).collect()}
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_mix_meets_its_targets(spark, folder, rows):
    got = mixing.mix_documents(spark, folder).collect()
    sizes, targets, taken = defaultdict(int), {}, defaultdict(int)
    for r in got:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        targets[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    assert len(got) == len(rows)
    weights = dict(zip(("a", "b", "c", None), (3, 1, 2, 3), strict=True))
    left, open_, expected = 1.5 * sum(sizes.values()), set(sizes), {}
    while over := {s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 2 * sizes[s]}:
        expected |= {s: 2 * sizes[s] for s in over}
        left, open_ = left - sum(2 * sizes[s] for s in over), open_ - over
    expected |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    for source in sizes:
        assert targets[source] == pytest.approx(expected[source]) and abs(taken[source] - targets[source]) <= 1
    assert sorted(map(tuple, mixing.mix_documents(spark, folder).collect()), key=_key) == sorted(map(tuple, got), key=_key)


def test_mix_draws_whole_rows(docs):
    drawn = mixing.draw_mix(docs)
    assert drawn.columns == docs.columns
    assert {r.doc_id for r in drawn.collect()} <= {r.doc_id for r in docs.collect()}


def test_shards_are_even_and_gapless(spark, folder, rows):
    got = sharding.shard_documents(spark, folder).collect()
    assert len(got) == len(rows)
    places = defaultdict(list)
    for r in got:
        places[r.shard].append(r.slot)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_moves_few_slots(spark, tmp_path):
    records = spark.range(20_000).select(sharding.virtual_slot("id").alias("slot"), (sharding.F.col("id") % 50 + 1).alias("size"))
    sizes = sharding.slot_sizes(records, "slot", "size").cache()
    first = sharding.new_slot_map(sizes, 8)
    sharding.save_slot_map(first, str(tmp_path / "map"))
    sharding.save_slot_map(sharding.rebalance(sharding.load_slot_map(spark, str(tmp_path / "map")), sizes, 9), str(tmp_path / "map"))
    old, new = ({r.virtual_slot: r.shard for r in sharding.load_slot_map(spark, str(tmp_path / "map"), v).collect()} for v in (1, None))
    assert len(old) == len(new) == sharding.SLOTS
    moved = {new[s] for s in old if new[s] != old[s]}
    loads = defaultdict(int)
    for r in sizes.collect():
        loads[new[r.virtual_slot]] += r.slot_bytes
    assert 8 in moved and max(loads.values()) < 1.02 * min(loads.values())
    assert sum(new[s] != old[s] for s in old) < sharding.SLOTS / 7


def test_leaks_also_with_other_values(spark):
    twice = "we gave 12 stones to the river and 12 stones to the road before the long morning was over"
    item = "a train leaves the old harbour at 9 with Maria and 40 boxes of quiet stone for the garden market"
    other = item.replace("Maria", "Peter").replace("40", "75")
    texts = [None, "", "nothing of it is here " * 5, f"Before it. {item}, and after.", f"So {other} then", twice.upper(),
             "so " + twice.replace("12", "31"), "so " + twice.replace("12", "31", 1), " ".join(item.split()[:9])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame([(1, item), (2, twice), (3, None), (4, "")], "item_id bigint, text string")
    kept = decontamination.drop_leaks(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2, 7, 8}


def _leaks(spark, items: list[str], texts: list[str]) -> set[int]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    return {r.doc_id for r in docs.collect()} - {r.doc_id for r in decontamination.drop_leaks(docs, benchmark).collect()}


def test_short_items_and_rows_of_numbers_leak_at_any_place(spark):
    """The items and texts are made up."""
    items = ["green owls read", "seven grey boats cross the bay at dawn", "codes 11 12 13 14 15 16 17 18 19 20 21 22 end"]
    texts = [f"{'so ' * before}{item} and on" for item in items for before in range(7)]
    clean = ["green owls write", "seven grey boats cross the bay at noon", "codes 31 32 33 34 35 36 37 38 39 40 41 42 end"]
    assert _leaks(spark, items, texts + clean) == set(range(len(texts)))


def test_single_words_are_no_leaks(spark):
    """The items and texts are made up."""
    items = ["Yes", "Forty two", "green owls read", "", "--"]
    assert _leaks(spark, items, ["and she said yes to forty two", "green owls read"]) == {1}
    short = decontamination.short_items(spark.createDataFrame(list(enumerate(items)), "item_id int, text string"))
    assert {r.item_id for r in short.collect()} == {0, 1, 3, 4}


def test_verbatim_runs_equal_brute_force(spark):
    """Runs of any length up to the whole item, at any place; the words are made up."""
    draw = random.Random(8)
    words = [f"{a}{b}o" for a in "bdfgklmnprst" for b in "aeiou"]
    items = [" ".join(draw.sample(words, 30)) for _ in range(6)]
    texts = []
    for _ in range(120):
        item, n = draw.choice(items).split(), draw.randint(8, 20)
        at = draw.randint(0, 30 - n)
        texts.append(" ".join(draw.choices(words, k=draw.randint(0, 9)) + item[at : at + n] + draw.choices(words, k=5)))

    def longest(text: list[str], item: list[str]) -> int:
        best, row = 0, [0] * (len(item) + 1)
        for w in text:
            row = [0] + [row[j] + 1 if w == v else 0 for j, v in enumerate(item)]
            best = max(best, *row)
        return best

    want = {i for i, t in enumerate(texts) if any(longest(t.split(), x.split()) >= decontamination.RUN for x in items)}
    assert _leaks(spark, items, texts) == want and 0 < len(want) < len(texts)


def test_names_that_open_a_sentence_leak(spark):
    """The question is made up."""
    item = "Tom has 3 apples. Tom buys 4 more apples. How many apples does Tom have now?"
    other = item.replace("Tom", "Anna").replace("3", "5").replace("4", "6")
    texts = [other, f"Question: {other} Answer: 11", item.upper(), other.replace("Anna buys", "Peter buys"), "How many apples does Tom have? Tom has 3."]
    assert _leaks(spark, [item], texts) == {0, 1, 2}


def test_values_after_a_quoted_run_do_not_excuse_it(spark):
    """The item and the texts are made up."""
    start = "the 12 quiet boats left the old stone harbour long before the first cold rain"
    item = f"{start} and then some 12 more came home"
    texts = [f"{start} but later only 31 of them", f"{start} and then some 31 more sank", f"{start} fell on us all 31 times"]
    assert _leaks(spark, [item], texts) == {0, 1, 2}


def test_token_counts_equal_the_tokenizer():
    from tokenizers import Tokenizer, models, pre_tokenizers

    words = token_counts.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    top = max(words.scores)
    vocabulary = [("<unk>", top), *zip(words.pieces, words.scores, strict=True), *((f"<0x{b:02X}>", top) for b in range(256))]
    reference = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    reference.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    counter = token_counts.Counter(words)
    for text in [*(t or "" for t in _texts()), " ", " a", "a  b ", "中文 \n🙂🙂x", "▁x", "The river was quiet.", "aaaaaaaaaaaaaaaaaaaa"]:
        assert counter.count(text) == len(reference.encode(text, add_special_tokens=False).ids)


def test_classifier_on_held_out_labels(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    scored = compression_classifier.score_documents(spark, data)
    labels = spark.read.parquet(f"{data}/labels.parquet")
    rows = scored.where("held_out").join(labels, "doc_id").where("quality is not null").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / (len(good) * len(bad)) > 0.95
    assert all(0 <= r.score <= 1 for r in scored.collect())


def test_classifier_without_labels(spark, docs):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    assert compression_classifier.train(docs, labels).weights == (0.0, 0.0, 0.0)


def test_page_text_on_unseen_pages():
    field = page_text.train(labelled_pages.labelled_pages())
    for page in labelled_pages.labelled_pages(60, seed=123):
        assert page_text.main_text(page, field) == "\n".join(b.text for b in page_text.leaf_blocks(page) if b.main)
    page = "<body><nav><a href=x>Menu</a></nav><article><h1>A &amp; b</h1><p>One\n  two<br>three.<script>var t='<p>';</script><p>Four.</article><footer>(c)</footer>"
    assert page_text.main_text(page, field) == "A & b\nOne two three.\nFour."
    assert page_text.main_text(None, field) == page_text.main_text("", field) == ""


def test_head_without_an_end_tag():
    for start in ("<body>", "", "<body class=x>"):
        page = f"<html><head><meta charset=utf-8><title>Hidden</title><style>p {{}}</style>\n{start}<p>One.</p><p>Two.</p>"
        assert [b.text for b in page_text.leaf_blocks(page)] == ["One.", "Two."]
        assert page_text.leaf_blocks(page) == page_text.leaf_blocks(page.replace("</style>", "</style></head>"))


def test_malformed_and_deeply_nested_pages():
    def texts(page: str) -> list[str]:
        return [b.text for b in page_text.leaf_blocks(page)]

    assert texts("<p>a</p><![foo[x]]>b") == ["a", "b"]
    assert texts("<p>a<![ x")[0].startswith("a")
    assert texts("<div class=x>a" * 10_000) == ["a"] * 10_000


def test_entities_equal_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    draw = random.Random(5)
    for _ in range(3000):
        text = "".join(draw.choices("ab1.@- 25", k=40))
        for kind, pattern in patterns.items():
            expected = [m.span() for m in re.finditer(pattern, text) if kind != "ip" or all(int(p) < 256 for p in m[0].split("."))]
            assert [(a, b) for k, a, b in personal_data.find_entities(text) if k == kind] == expected
    text = "é 4111 1111 1111 1111, 4111-1111-1111-1112 or +1 (555) 010-9999"
    assert [text[a:b] for _, a, b in personal_data.find_entities(text)] == ["4111 1111 1111 1111", "+1 (555) 010-9999"]


def test_words_that_give_an_entity_away(spark):
    rows = [(i, f"intro{i} other{i} goldfinch a{i} me@example.org b{i} the c{i}") for i in range(5)]
    rows += [(5, None), (6, "the the the the the the the the"), (7, "goldfinch"), (7, "goldfinch")]
    found = personal_data.find_spans(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert len(found) == len(rows)
    assert personal_data.redact(found[0].text, found[0].spans) == "intro0 other0 [term] a0 [email] b0 the c0"
    assert found[5].spans == found[6].spans == ""
    assert found[7].spans == found[8].spans == "term:0:9"


def test_revealing_terms_away_from_the_entity_and_in_copies(spark):
    texts = [f"é{i} “{i}” x{i} (Goldfinch), a{i} me@example.org b{i} at c{i}" for i in range(4)] * 25
    texts += ["nobody knows where goldfinch. sings", *[f"look at {i} this at {i + 1} once" for i in range(20)], None, ""]
    docs = spark.createDataFrame([(i, t, {"a": 1}) for i, t in enumerate(texts)], "spans int, body string, near map<string,int>")
    clean = personal_data.sanitize(docs, "body")
    assert clean.columns == docs.columns
    got = {row[0]: row[1] for row in clean.collect()}
    assert [got[i] for i in range(100)] == [f"é{i % 4} “{i % 4}” x{i % 4} ([term]), a{i % 4} [email] b{i % 4} at c{i % 4}" for i in range(100)]
    assert got[100] == "nobody knows where [term]. sings"
    assert [got[i] for i in range(101, len(texts))] == texts[101:]
    removed = personal_data.sanitize(docs, "body", remove_terms=True).where("spans = 100").first()
    assert removed[1] == "nobody knows where . sings"


def test_long_words_near_an_entity_are_neighbours():
    text = f"a {'b' * 500} me@example.org {'c' * 500} d"
    for _, _, words in personal_data.text_chunks(personal_data.pa.array([text])):
        at = personal_data.locate_terms(words)
        near = [i for _, i in personal_data.neighbours(at["start"], at["end"], personal_data.find_entities(text))]
        assert [text[at["start"][i] : at["end"][i]] for i in near] == ["a", "b" * 500, "c" * 500, "d"]


def test_taken_names_map_columns_and_text_ids(spark):
    rows = [(f"d{i}", t, {"k": i}, 1, 2, 3.0) for i, t in enumerate(["one two three", "one two three", "four five six seven", None, ""])]
    docs = spark.createDataFrame(rows, "doc_id string, text string, source map<string,int>, n_tokens int, n_chars int, kept_share double")
    vocabulary = token_counts.Vocabulary("small", ("▁", "one", "o"), (-1.0, -1.0, -2.0))
    model = compression_classifier.Model(b"\0" * 8, b"\0" * 8, (0.0, 0.0, 0.0))
    sizes = compression_classifier.with_sizes(docs, "text", model.good, model.bad)
    for result, added in ((token_counts.with_token_counts(docs, vocabulary), ["n_tokens_"]), (sizes, ["size_difference", "kept_share_"]),
                          (page_text.add_main_text(docs, page_text.trained_field(), "text"), ["text_", "n_chars_"])):
        assert result.columns == docs.columns + added
        assert result.select("doc_id", *added).count() == len(rows)
        assert result.where("false").count() == 0
    assert {r[0] for r in sizes.select(compression_classifier.score(model, sizes.columns[-2:])).collect()} == {0.5}
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()) == ["d0", "d2", "d3", "d4"]
    by_source = docs.withColumnsRenamed({"source": "tags"}).selectExpr("*", "'a' as source")
    mixed = mixing.draw_mix(by_source)
    assert mixed.columns == by_source.columns
    assert {r.doc_id for r in mixed.collect()} >= {"d2"}


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    for result in (quality_rules.keep_good(none), near_duplicates.keep_one_of_each(none), decontamination.drop_leaks(none, benchmark),
                   mixing.draw_mix(none), sharding.assign_shards(none), substring_dedup.remove_passages(none), personal_data.find_spans(none)):
        assert result.count() == 0
    assert hashlib.sha256(b"").hexdigest() == substring_dedup.remove_passages(docs.where("doc_id = 0")).select(sharding.F.sha2("kept_text", 256)).first()[0]


def test_stages_keep_the_columns(spark, folder, docs):
    import corpus_pipeline

    spark.createDataFrame([(1, "an item that no text holds")], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    table = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, folder)
        assert table.columns == docs.columns
    assert corpus_pipeline.run(spark, folder).columns[: len(docs.columns)] == docs.columns
