"""The corpus operators against brute force, exact round trips and held-out rows, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagepulse.llm import backoff, bpe, mixing, quality, simhash, spans, token_files, topk, toxicity, url_lists
from pagepulse.storage import new_folder

WORDS = "river stone light window garden silver morning paper bridge winter candle forest".split()
DOCS = "doc_id bigint, text string, source string, words string, spans string, copy string"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ".", ",", str(rng.randint(0, 99))]) for _ in range(n))


def rows() -> list[tuple]:
    """Made-up documents with odd ones: NULLs, blanks, a repeated row, a long text, symbols and copies."""
    passage = prose(99, 80) + "."
    texts = [None, "", " \n\t ", "one", "Two words", "<|endoftext|> a  b", "é 日本 😀\r\n# $ %", prose(1, 60), prose(1, 60)]
    texts += [f"{prose(i, 70)}. {passage} {prose(i + 50, 40)}" for i in (10, 11, 12)]
    texts += ["same line here\n" * 40, prose(5, 20_000)]
    out = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", None, "y") for i, t in enumerate(texts)]
    return [*out, out[8], (None, prose(3, 60), "s1", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measurements(docs):
    for r in quality.ledger(docs).collect():
        words = split(r.doc.text)
        lines = [line for line in (r.doc.text or "").split("\n") if split(line)]
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.doc.text or ""))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))


def test_ablations_count_documents_that_one_rule_rejects(docs):
    failures = [r.failures for r in quality.ledger(docs).select("failures").collect()]
    for r in quality.ablations(quality.ledger(docs), "v1").collect():
        bit = quality.policy_mask([r.rule])
        assert r.n_failed == sum(f & bit != 0 for f in failures)
        assert r.n_only == sum(f == bit for f in failures)


def test_near_duplicate_groups(docs):
    found = simhash.near_duplicates(docs).collect()
    prints = {int(r.fingerprint, 16) for r in found}
    group = {p: p for p in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (a ^ b).bit_count() <= 2)
    smallest = {}
    for r in found:
        if r.doc_id is not None:
            g = group[int(r.fingerprint, 16)]
            smallest[g] = min(smallest.get(g, r.doc_id), r.doc_id)
    assert len(found) == docs.count()
    assert all(r.component_id == smallest.get(group[int(r.fingerprint, 16)]) for r in found)


def test_tree_shards_find_every_close_pair():
    rng = random.Random(4)
    values = list({rng.getrandbits(12) for _ in range(200)})
    tree = simhash.BKTree(2)
    for i, v in enumerate(values):
        assert set(tree.link(v)) == {w for w in values[:i] if (v ^ w).bit_count() <= 2}


def test_one_row_of_each_group_stays(docs):
    kept = [r.doc_id for r in simhash.keep_one_per_group(docs).collect()]
    assert 7 in kept and 8 not in kept and None in kept
    assert len(kept) == len(set(kept))


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    texts = [(5, prose(1, 60)), (5, prose(2, 60)), (None, prose(2, 60)), (None, prose(3, 60)), (None, prose(3, 60))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted((str(i), t) for i, t in (texts[0], texts[1], texts[3]))


def test_repeated_passage_stays_in_the_first_document_only(docs):
    found = {r.doc_id: r for r in spans.remove_repeated_spans(docs.where("doc_id between 9 and 11")).collect()}
    inside = " ".join(prose(99, 80).split()[30:50])
    assert inside in found[9].text and inside not in found[10].text and inside not in found[11].text
    assert all(prose(i, 50) in found[i - 1].text for i in (10, 11, 12))


def test_passage_in_mid_sentence_is_found_wherever_it_stands():
    rng = random.Random(8)
    plain = lambda n: " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 99)}" for _ in range(n))
    for _ in range(500):
        passage = plain(51)
        one, other = (spans.cut(f"{plain(rng.randint(1, 30))} {passage} {plain(rng.randint(1, 30))}")[1:] for _ in "ab")
        assert np.isin(spans.span_hashes(*one, 3, 20)[2], spans.span_hashes(*other, 3, 20)[2]).any()


def test_repeated_passage_goes_up_to_its_last_sentence(spark):
    rng = random.Random(9)
    sentence = lambda n: " ".join(f"{rng.choice(WORDS)}{rng.randint(0, 999)}" for _ in range(n)) + ". "
    texts, rest = [], []
    for _ in range(30):
        passage = "".join(map(sentence, (25, 5, 5, 5)))
        texts.append(sentence(12) + passage + sentence(12))
        rest.append((sentence(12), sentence(12)))
        texts.append(passage.join(rest[-1]))
    found = spans.remove_repeated_spans(spark.createDataFrame(enumerate(texts), "doc_id bigint, text string"))
    got = {r.doc_id: r.text for r in found.collect()}
    assert [got[2 * i + 1] for i in range(30)] == ["".join(r) for r in rest]
    assert [got[2 * i] for i in range(30)] == texts[::2]


def test_one_row_keeps_a_passage_that_rows_without_own_ids_share(spark):
    passage = prose(99, 80) + ". "
    for ids in ([None] * 4, [7] * 4, [None, None, 7, 7]):
        texts = [passage + prose(1, 30), passage + prose(2, 30), passage, passage]
        docs = spark.createDataFrame(zip(ids, texts), "doc_id bigint, text string")
        found = spans.remove_repeated_spans(docs).collect()
        assert sorted(str(r.doc_id) for r in found) == sorted(map(str, ids))
        assert sum(passage.strip() in r.text for r in found) == 1
        assert sum(r.n_removed > 0 for r in found) == 3


def test_sentences_join_to_the_text():
    for r in rows():
        assert "".join(spans.sentences(r[1] or "")) == (r[1] or "")


def test_bpe_equals_the_library_and_decodes_to_the_text(docs):
    definition = bpe.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    for r in bpe.encode_and_decode(docs, definition).join(docs.dropDuplicates(["doc_id"]), "doc_id").collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == (r.text or "")
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_token_files_round_trip(spark, docs):
    definition, path = bpe.tokenizer_definition(), new_folder(spark, "test-token-files")
    token_files.write_token_files(docs, path, definition)
    library, start = Tokenizer.from_str(definition), 0
    found = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows()), key=lambda i: -1 if i is None else i)
    texts = {r[0]: r[1] for r in rows()}
    for r in found:
        assert r.ids == [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert r.start == start
        start += r.n_tokens


def test_sources_reach_their_weights(spark):
    docs = spark.range(6000).selectExpr("id as doc_id", "'some text' as text", "if(id < 5000, 'big', null) as source")
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0), ("absent", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 3000) < 250 and abs(counts[None] - 3000) < 250
    assert mixed.exceptAll(mixing.mix_sources(docs, weights)).count() == 0


def test_language_model_equals_a_plain_one(docs):
    held_out = F.col("doc_id") % 4 == 1
    data = [(r[0], [*re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(split(r[1]))).split(" "), "\n"]) for r in rows()]
    data = [(i, [w for w in words if w]) for i, words in data]
    one, two = Counter(), Counter()
    for i, words in data:
        if i is None or i % 4 != 1:
            one.update(words)
            two.update(zip(["\t", *words], words))
    total, kinds = sum(one.values()), len(one)
    alone = lambda w: (one[w] + 0.1) / (total + 0.1 * (kinds + 1))
    after = lambda v, w: (two[v, w] + 500 * alone(w)) / (one["\n" if v == "\t" else v] + 500)
    want = sorted((sum(math.log10(after(v, w)) for v, w in zip(["\t", *x], x)), len(x)) for _, x in data)
    got = sorted((r.score, r.n_tokens) for r in backoff.score_texts(docs, held_out).collect())
    assert np.allclose(want, got)


def test_segments_are_the_maximal_ones():
    rng = random.Random(7)
    for _ in range(200):
        scores = [rng.choice([-1.0, -1.0, -1.0, 2.0, 3.5]) for _ in range(rng.randint(1, 25))]
        places = np.array([i for i, s in enumerate(scores) if s > 0], int)
        got = toxicity.segments(places, np.array([scores[i] for i in places]), 1.0)

        def best(low: int, high: int) -> list[tuple[int, int, float]]:
            """The best run of scores, and the same on either side of it."""
            runs = [(sum(scores[i : j + 1]), i - j, -i, i, j) for i in range(low, high) for j in range(i, high)]
            top = max(runs, default=(0,))
            if top[0] <= 0:
                return []
            return [*best(low, top[3]), (top[3], top[4], top[0]), *best(top[4] + 1, high)]

        assert sum(s for _, _, s in got) == pytest.approx(sum(s for _, _, s in best(0, len(scores))))


def test_toxic_documents_are_told_from_clean_ones_unseen(spark):
    # made-up insults stand for toxic words
    texts = [(i, prose(i, 60) + (" you zorgling blarfhead " if i % 4 == 0 else " ") + prose(i + 1000, 60)) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic")
    model = toxicity.fit(docs, labels.where("doc_id < 300"))
    held_out = toxicity.score(docs.where("doc_id >= 300"), model).collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in held_out)


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, [float(x) for x in rng.normal(size=8) * (1 + i % 7)]) for i in range(300)]
    vectors += [(300 + i, vectors[0][1]) for i in range(20)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 8), (403, [0.0] * 8), (404, [1.0, 2.0])]
    frame = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in [*vectors, odd[3]]}
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in topk.top_k(topk.whole_numbers(frame), F.col("vec_id") % 20 == 0).collect()}
    for q in (i for i in whole if i % 20 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [got[q, n + 1] for n in range(5)] == [(i, -s) for s, i in scores]


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = [("a", "bad.example", True, True, day(2)), ("a", "bad.example", True, False, day(5))]
    changes += [("b", "sub.bad.example/ok", False, True, day(1)), (None, None, None, None, None)]
    listed = spark.createDataFrame(changes, "list_name string, pattern string, blocks boolean, listed boolean, changed_at timestamp")
    captures = [("http://Sub.bad.example/x", day(n), n == 2 or n == 4) for n in (1, 2, 4, 5)]
    captures += [("http://sub.bad.example/ok/1?q", day(3), False), (None, day(3), False), ("http://notbad.example", day(3), False)]
    found = url_lists.judge_captures(spark.createDataFrame(captures, "url string, fetched_at timestamp, want boolean"), listed)
    assert found.count() == len(captures) and found.where("blocked != want").count() == 0


def test_empty_tables(spark, nothing):
    definition, path = bpe.tokenizer_definition(), new_folder(spark, "test-empty")
    token_files.write_token_files(nothing, path, definition)
    results = [
        quality.ledger(nothing),
        simhash.near_duplicates(nothing),
        spans.remove_repeated_spans(nothing),
        mixing.mix_sources(nothing, mixing.tempered_weights(mixing.source_sizes(nothing))),
        bpe.encode_and_decode(nothing, definition),
        token_files.read_token_files(spark, path),
        backoff.score_texts(nothing, F.lit(False)),
        toxicity.score(nothing, toxicity.fit(nothing, nothing.selectExpr("doc_id", "1 as toxic"))),
        topk.top_k(topk.whole_numbers(spark.createDataFrame([], "vec_id bigint, embedding array<float>")), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_vectors_that_share_an_id_or_are_empty_take_part(spark):
    rows = [(1, [1.0]), (1, [3.0]), (2, [2.0]), (20, []), (40, []), (20, [5.0])]
    frame = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = topk.top_k(topk.whole_numbers(frame, scale=1), F.col("vec_id") % 20 == 0, k=3).collect()
    assert sorted(tuple(r) for r in found) == [(20, 1, 1, 15), (20, 1, 40, 0), (20, 2, 2, 10), (20, 3, 1, 5), (40, 1, 20, 0)]


def test_repeated_words_in_a_text_of_many_distinct_words(spark):
    words = [f"w{i}" for i in range(3000)]
    texts = spark.createDataFrame([(0, " ".join(words)), (1, " ".join([*words, *words[:5]]))], "doc_id bigint, text string")
    assert {r.doc.doc_id: r.n_repeat_words for r in quality.ledger(texts).collect()} == {0: 0, 1: 10}


def test_dictionary_also_learns_from_long_texts(spark):
    texts = spark.createDataFrame([(i, prose(i, 1500)) for i in range(300)], "doc_id bigint, text string")
    assert len(token_files.train_dictionary(texts, bpe.tokenizer_definition())) > 1000


def test_a_removal_ends_an_entry_whatever_it_says_about_blocking(spark):
    day = lambda n: datetime(2024, 1, n)
    changes = [("a", "x.example", False, True, day(1)), ("a", "x.example", True, True, day(3)), ("a", "x.example", None, False, day(5))]
    listed = spark.createDataFrame(changes, "list_name string, pattern string, blocks boolean, listed boolean, changed_at timestamp")
    found = url_lists.validity_intervals(listed).select("blocks", "since", "until").collect()
    assert sorted(tuple(r) for r in found) == [(False, day(1), day(3)), (True, day(3), day(5))]
    assert url_lists.validity_intervals(listed.limit(0)).count() == 0


def test_columns_named_like_internal_ones_stay_as_they_are(spark):
    names = ["__row", "__doc", "__rest", "__spans", "column_0"]
    rows = [(i, prose(i // 2, 60), *(f"{name} {i}" for name in names)) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    assert simhash.near_duplicates(docs).count() == 6
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and sorted(tuple(r) for r in kept.collect()) == rows[::2]
    cleaned = spans.remove_repeated_spans(docs)
    assert cleaned.columns == [*docs.columns, "n_sentences", "n_removed"]
    assert sorted(tuple(r)[2:-2] for r in cleaned.collect()) == [r[2:] for r in rows]


@pytest.mark.parametrize("blank", ["", " ", "\n", "\t", "\x85", "\xa0", " ", "　"])
def test_pieces_open_at_spaces_before_visible_characters(blank):
    for text in (f"one two{blank}", f"one {blank}two three", f"{blank}one {blank}", f" {blank}", f"a{blank} b"):
        cuts = [i for i in range(1, len(text) - 1) if text[i] == " " and text[i + 1] not in " \n\t\x85\xa0 　"]
        assert bpe.pieces(text) == [p for p in (text[i:j] for i, j in zip([0, *cuts], [*cuts, None])) if p]
