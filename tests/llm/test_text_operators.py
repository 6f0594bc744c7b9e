"""Text operators on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import itertools
import random
import zlib

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterwise.llm import (chunked_encoding, components, embedding_links, language_id, packing, quality_neighbours, quality_rules,
                           sketch_join, surrogates, tables, token_shards, url_filter)
from meterwise.llm.tokens import tokenizer_path
from meterwise.session import run_folder

DOCS = "doc_id long, text string, score double, lang string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, repeated, non-Latin and long texts, with columns that operators add themselves."""
    long = " ".join(words(1, 6000))
    texts = [None, "", " \n\t", "one two", "one two", "Ein Straßenschild, größer. 東京 <|endoftext|>", long, long + " end"]
    rows = [(i, text, 0.1, "xx") for i, text in enumerate(texts)] + [(3, "one two", 0.1, "xx"), (None, "no id here", 0.1, None)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_packing_places_every_id_once(odd_docs, tokenizer):
    pieces = packing.pack(odd_docs, window=256).collect()
    expected = sorted(len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in odd_docs.collect())
    assert sum(p.length for p in pieces) == sum(expected)
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p.sequence_id, p.offset)), key=lambda p: p.sequence_id):
        end = 0
        for piece in group:
            assert piece.offset == end
            end += piece.length
        assert end <= 256


def test_chunked_encoding_equals_whole_encoding(odd_docs, tokenizer):
    for row in chunked_encoding.encode_and_decode(odd_docs.where("doc_id IS NOT NULL")).collect():
        texts = [r.text or "" for r in odd_docs.where(F.col("doc_id") == row.doc_id).collect()]
        ids = tokenizer.encode(texts[0], add_special_tokens=False).ids
        assert list(row.ids) == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_token_shards_round_trip(spark, odd_docs, tokenizer):
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    path = run_folder(spark, "shard_test")
    token_shards.write_shards(docs, path, end_id=2)
    found = {r.doc_id: zlib.crc32(bytes(r.ids)) for r in token_shards.read_documents(spark, path).collect()}
    assert found == {r.doc_id: zlib.crc32(np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes())
                     for r in docs.collect()}


def test_token_shards_give_every_row_of_a_wanted_id(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b c"), (2, "b c"), (3, "d"), (None, "e")], "doc_id long, text string")
    path = run_folder(spark, "shard_test")
    token_shards.write_shards(docs, path)
    rows = {ids: sorted((r.doc_id, bytes(r.ids)) for r in token_shards.read_documents(spark, path, ids and list(ids)).where("doc_id IS NOT NULL").collect())
            for ids in [None, (2, 3, 9)]}
    assert len(rows[2, 3, 9]) == 4 and rows[2, 3, 9] == [r for r in rows[None] if r[0] > 1]


def test_url_rules_take_the_longest_match(spark):
    rules = [url_filter.Rule("allow", "com/"), url_filter.Rule("block", "example.com/en/")]
    urls = ["http://a.EXAMPLE.com/en/x", "http://example.com/de", "http://notexample.com/en/", None, "no scheme"]
    pages = spark.createDataFrame([(i, url, "own", "own") for i, url in enumerate(urls)], "page_id long, url string, best string, place string")
    rows = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert all((r.best, r.place) == ("own", "own") for r in rows.values())
    assert [rows[i].rule for i in range(5)] == ["example.com/en/", "com/", "com/", None, None]
    assert [rows[i].verdict for i in range(3)] == ["block", "allow", "allow"]
    assert (rows[3].host, rows[4].path) == ("", "")


def test_quality_counts(spark):
    text = "a b c d e x\na b c d e y\n\n# z\n# z"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    one, none = quality_rules.count_words_and_lines(docs).orderBy("doc_id").collect()
    assert (one.n_words, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (16, 2, 1, 10)
    assert [none[c] for c in quality_rules.COUNTS] == [0] * 5


def test_similar_sets_meet_in_any_order_of_frequency():
    draws = np.random.default_rng(1)
    for size in (4, 30, 63, 70, 250, 300, 2000, 5000):
        common = draws.integers(0, 2**64, size, np.uint64)
        own = draws.integers(0, 2**64, (2, size // 7), np.uint64)
        one, other = (np.unique(np.concatenate([common, rest])) for rest in own)  # 7 of 9 in common
        frequency = draws.integers(0, 40, 1 << sketch_join.TALLY_BITS).astype(np.uint8)
        keys = [sketch_join.join_keys(s, frequency) for s in (one, other)]
        shared = np.intersect1d(*keys)
        bands, counts = np.unique(shared & np.uint64(sketch_join.BAND_BITS - 1), return_counts=True)
        assert counts.max() >= 3 * max(len(one), len(other)) // 80 + 1


def test_near_copies_gather_no_table_of_texts_on_the_driver(spark, monkeypatch):
    plans = []

    def saved(frame, job):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return tables.saved(frame, job)

    monkeypatch.setattr(sketch_join, "saved", saved)
    monkeypatch.setattr(components, "saved", saved)
    text = words(3, 80)
    docs = spark.createDataFrame([(i, " ".join(text[:70 + i]), None, None) for i in range(8)], DOCS)
    found = sketch_join.group_texts(docs)
    assert {r.component_id for r in found.collect()} == {0}
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert len(plans) > 10 and not [plan for plan in plans if "Broadcast" in plan]


def test_id_filter_passes_every_id_and_few_others(spark):
    ids = spark.createDataFrame([(i * 7919,) for i in range(1000)] + [(None,)], "doc_id long")
    bits = np.unpackbits(sketch_join.id_filter(ids), bitorder="little")
    places = [r.place - 1 for r in ids.select(sketch_join.filter_place("doc_id").alias("place")).collect()]
    assert bits[places].all() and bits.sum() == len(set(places))


def test_near_copies_equal_brute_force(spark, odd_docs):
    texts = {}
    for seed, size in enumerate([3, 12, 40, 70, 150, 260, 700, 1500]):
        base = words(seed, size)
        for copy in range(8):  # copies with more and more changes, to both sides of the threshold
            changed = list(base)
            for at in random.Random(copy).sample(range(size), min(size, copy * size // 90 + (copy > 5))):
                changed[at] = f"new{copy}x{at}"
            texts[len(texts) + 100] = " ".join(changed)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text"))
    texts |= {r.doc_id: r.text for r in odd_docs.collect()}

    sets = {}
    for doc_id, text in texts.items():
        found = (text or "").lower().split()
        sets[doc_id] = {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    ids = sorted(i for i in texts if i is not None)
    root = {i: i for i in ids}
    for a, b in itertools.combinations(ids, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted([root[a], root[b]])
            root = {i: low if r == high else r for i, r in root.items()}
    rows = [r for r in sketch_join.group_texts(docs).collect() if r.doc_id is not None]
    assert {r.doc_id: r.component_id for r in rows} == root
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in rows)


def test_families_of_copies_equal_pairwise_comparison(spark, monkeypatch):
    monkeypatch.setattr(sketch_join, "FAMILY_BLOCK", 32)
    monkeypatch.setattr(sketch_join, "TABLE_WIDTH", 64)
    base, passage = words(20, 150), words(21, 60)
    texts = {}
    for i in range(200):  # copies with different changes: some pairs are similar, some only through others
        changed = list(base)
        for at in random.Random(i).sample(range(150), i % 10):
            changed[at] = f"new{i}x{at}"
        texts[i] = " ".join(changed)
    texts |= {1000 + i: " ".join(words(100 + i, 25) + passage) for i in range(100)}  # a common passage, but not similar
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(50)
    sets = {i: {tuple(t.split()[j:j + 5]) for j in range(len(t.split()) - 4)} for i, t in texts.items()}
    root = {i: i for i in texts}
    for a, b in itertools.combinations(texts, 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted([root[a], root[b]])
            root = {i: low if r == high else r for i, r in root.items()}
    assert {r.doc_id: r.component_id for r in sketch_join.group_texts(docs).collect()} == root
    assert len(set(root.values())) > 100


def test_a_row_without_an_id_links_its_neighbours(spark):
    base = words(30, 100)
    texts = [(1, base), (None, base[:88] + words(31, 12)), (2, base[12:88] + words(31, 12))]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in sketch_join.group_texts(docs).collect()} == {1: 1, 2: 1, None: 1}


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((20, 16))
    x = np.repeat(centres, 10, axis=0) + 0.28 * draw.standard_normal((200, 16))
    x[7] = x[3]
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15]
    rows += [(1000 + i, v, "clash") for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in embedding_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, links string"), missed=1e-9).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    assert [found[i].n_links for i in range(200)] == (linked.sum(axis=1) - 1).tolist()
    reach = linked
    for _ in range(8):
        reach = (reach.astype(int) @ reach.astype(int)) > 0
    assert [found[i].component_id for i in range(200)] == reach.argmax(axis=1).tolist()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i in range(1000, 1006))


def test_language_of_unseen_texts(spark, odd_docs):
    samples = {"en": "the house and the garden with this thing", "de": "das haus und der garten mit diesem ding"}
    model = language_id.fit(spark.createDataFrame(list(samples.items()), "lang string, text string"))
    docs = spark.createDataFrame([("gartenhaus dingen",), ("Things, gardening",), ("123 !",), (None,)], "text string")
    assert [r.lang_pred for r in language_id.identify(docs, model).collect()] == ["de", "en", "und", "und"]
    assert all(0 <= r.score <= 1 for r in language_id.identify(odd_docs, model).collect())


def test_long_texts_in_one_language_leave_the_words_of_others(spark):
    texts = [("aa", " ".join(words(i, 5000))) for i in range(6)] + [("bb", "seldom heard"), (None, "x"), ("cc", None)]
    model = language_id.fit(spark.createDataFrame(texts, "lang string, text string"), groups_per_language=50)
    assert model.languages == ["aa", "bb"] and {"seldom", "heard"} <= model.words.keys() and len(model.words) > 20_000


def test_quality_votes_separate_held_out_texts(spark, odd_docs):
    good = [(i, " ".join(words(i, 60)), 1) for i in range(40)]
    bad = [(i, "$$$ ".join(words(i, 60)).upper(), 0) for i in range(40, 80)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, label int")
    model = quality_neighbours.fit(docs, docs.where("doc_id % 2 = 0").select("doc_id", "label"))
    scores = quality_neighbours.score(docs.where("doc_id % 2 = 1"), model).collect()
    assert min(r.score for r in scores if r.label) > 0.8 and max(r.score for r in scores if not r.label) < 0.2
    assert all(0 <= r.score <= 1 for r in quality_neighbours.score(odd_docs, model).collect())
    unlabelled = quality_neighbours.fit(docs, docs.limit(0).select("doc_id", "label"))
    assert {r.score for r in quality_neighbours.score(odd_docs, unlabelled).collect()} == {0.5}


def test_surrogates_keep_kind_and_identity(spark, odd_docs):
    # All personal data here is made up for the test.
    text = "Ask Mrs Anna Berg (anna.berg@mail.example.com, +1 (212) 555-0147) or 10.20.30.40; card 4111111111111111."
    docs = spark.createDataFrame([(1, text), (2, "From anna.berg@mail.example.com"), (3, None), (4, "v2 of it")], "doc_id long, text string")
    one, two, none, plain = surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    for original in ["Anna", "Berg", "anna.berg@mail", "555-0147", "10.20.30.40", "4111111111111111"]:
        assert original not in one.text
    assert one.text.startswith("Ask Mrs ") and "+1 (" in one.text and one.n_replaced == 5
    assert two.text.removeprefix("From ") in one.text
    assert none.text is None and (plain.text, plain.n_replaced) == ("v2 of it", 0)
    assert surrogates.replace_personal_data(odd_docs, "key").where("n_replaced > 0").count() == 0


def test_whole_names_and_their_later_mentions_are_replaced(spark):
    # All names here are made up for the test.
    texts = ["Mr John Michael Smith left. Smith's car stayed; John Smith said so, as did the Smiths of Smithfield.",
             "Mrs Smith-Jones met Mr McDonald and Mr O'Brien. Jones, McDonald and O'Brien's son agreed.",
             "Herr Dr. J. Berg und Frau von der Aue kamen. Aue sprach, Bergwerk blieb.",
             "As I told Mr Lund I was late. I saw Lund.", "Smith without a title stays."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    name = r"(\p{Lu}\p{Ll}+)"
    patterns = [rf"Mr {name} {name} {name} left\. \3's car stayed; \1 \3 said so, as did the \3s of Smithfield\.",
                rf"Mrs {name}-{name} met Mr {name} and Mr {name}\. \2, \3 and \4's son agreed\.",
                rf"Herr Dr\. {name} {name} und Frau von der {name} kamen\. \3 sprach, Bergwerk blieb\.",
                rf"As I told Mr {name} I was late\. I saw \1\.", "Smith without a title stays\\."]
    for row, pattern in zip(rows, patterns):
        assert regex.fullmatch(pattern, row.text), row.text
    for original in ["John", "Michael", "Jones", "Donald", "Brien", "Berg ", "Aue", "Lund"]:
        assert not any(original in row.text for row in rows)
    assert [row.n_replaced for row in rows] == [4, 6, 3, 2, 0]


def test_phone_numbers_of_any_grouping_and_addresses_after_dots_are_replaced(spark):
    # All numbers and addresses here are made up for the test.
    found = ["+33 1 23 45 67 89", "+49 30 12345678", "+44 20 7946 0958", "+49 (0)30 123-4567", "+34\u00a0612\u00a034\u00a056\u00a078",
             "+4930123456", "john@x.example.com", "a.b@x.example.com"]
    texts = [f"See ...{one}, ok." for one in found] + ["Call +33 1 23 45 67 89 10.20.30.40 now", "It rose +12 345 to 1.5"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = surrogates.replace_personal_data(docs, "key").orderBy("doc_id").collect()
    assert [row.n_replaced for row in rows] == [1] * len(found) + [2, 0]
    for row, one in zip(rows, found):
        look = "".join(r"\w" if c.isalnum() else regex.escape(c) for c in one)
        assert regex.fullmatch(rf"See \.\.\.{look}, ok\.", row.text) and one not in row.text, row.text
    assert rows[0].text.startswith("See ...+33 ") and rows[-1].text == texts[-1]


def test_clashing_surrogates_are_drawn_again(spark):
    names = [("male", f"Name{i}") for i in range(3000)]
    parts = spark.createDataFrame(names, "kind string, value string")
    again = surrogates.repeated_draws(parts, "key")
    drawn = parts.join(again, ["kind", "value"], "left").select(
        surrogates.draw(F.col("kind"), F.col("value"), F.coalesce("attempt", F.lit(0)), "key").alias("surrogate"))
    assert again.count() > 0 and drawn.distinct().count() == 3000


def test_empty_tables(spark, odd_docs):
    none = odd_docs.limit(0)
    assert sketch_join.group_texts(none).count() == 0
    assert surrogates.replace_personal_data(none, "key").count() == 0
    assert language_id.identify(none, language_id.fit(none)).count() == 0
    assert embedding_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
