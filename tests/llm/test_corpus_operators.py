"""Corpus preparation operators against brute force, round trips and odd rows.

All texts, labels and pages here are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quire.llm.components import connected_components
from quire.llm.context_mixing import score_texts
from quire.llm.fingerprints import PrefixHashes, fingerprint_edits, likeness
from quire.llm.knn_join import top_inner_products
from quire.llm.language_id import fit_language_filters, language_of
from quire.llm.mixing import mix_sources, word_count
from quire.llm.packing import distinct_spans, pack_documents
from quire.llm.queries import tokenizer_definition
from quire.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates
from quire.llm.spans import span_hashes
from quire.llm.toxicity import fit_toxicity, learn_models, toxicity_of
from quire.llm.url_filter import Rule, fit_url_model, host_of, judge_urls, path_of
from quire.llm.warc import read_archives, write_archives

WORDS = ("river stone lamp green quiet morning paper window slow bridge garden yellow train "
         "winter letter music corner silver bread cloud").split()
# ``id``, ``bits``, ``tokens`` and ``range`` are names that operators might use inside.
DOCS = ("doc_id long, text string, lang string, source string, id string, bits int, tokens string, "
        "range int")


def sentence(seed, size=40, words=WORDS):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) for _ in range(size))


def table(spark, texts, langs=None, sources=None):
    rows = [(i, t, (langs or [None] * len(texts))[i], (sources or ["s"] * len(texts))[i],
             "x", 7, None, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \t\n", "one", "one", "a" * 200_000, "word " * 60_000, "\u00a0é 漢字 😀", "!?"]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD).unionByName(table(spark, ODD[3:4]))


@pytest.fixture(scope="module")
def none(spark):
    return table(spark, ["x"]).limit(0)


def test_components(spark):
    links = [(1, 2), (2, 3), (3, 2), (9, 8), (7, 8), (5, 5), (None, 4)]
    links += [(i, i + 1) for i in range(100, 140)]
    got = dict(map(tuple, connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()))
    want = {1: 1, 2: 1, 3: 1, 7: 7, 8: 7, 9: 7} | {i: 100 for i in range(100, 141)}
    assert got == want


def test_near_duplicates_match_all_pairs(spark, odd, none):
    base = sentence(0, 300)
    texts = [base, base + " end", base.upper(), *[sentence(i, 5) for i in range(1, 60)],
             *[base.replace("lamp", "lamps", i) for i in range(6)], *ODD]
    prints = [fingerprint((t or "").encode(), 3) for t in texts]
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and group[i] > group[j]:
                    group[i], changed = group[j], True
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"])
           for r in near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}
    assert near_duplicates(odd).count() == len(ODD) + 1
    assert near_duplicates(none).count() == 0


def test_one_document_of_each_group_stays(spark, odd, none):
    one, other = sentence(1, 200), sentence(2, 200)
    # Id 5 names two texts; the last rows repeat others.
    rows = [(3, one, "a"), (5, one, "b"), (5, other, "c"), (None, other, "d"), (7, other, "e"),
            (None, sentence(3), "f"), (3, one, "g"), (9, None, "h"), (8, "", "i")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [
        (0, sentence(3)), (3, one), (5, other), (8, "")]
    prints = {fingerprint((t or "").encode(), 3) for t in ODD}
    assert drop_near_duplicates(odd).count() == len(prints)
    assert drop_near_duplicates(none).count() == 0


def test_languages(spark, odd, none):
    other = [w[::-1] + "en" for w in WORDS]
    texts = [sentence(i, 30, WORDS if i % 2 else other) for i in range(80)]
    docs = table(spark, texts, ["aa" if i % 2 else "bb" for i in range(80)])
    model = fit_language_filters(docs.where("doc_id < 60"))
    held = docs.where("doc_id >= 60").select("lang", language_of("text", model).alias("p")).collect()
    assert all(r["lang"] == r["p"]["lang"] and 0.5 < r["p"]["score"] <= 1 for r in held)
    found = {r["text"]: r["p"]["lang"] for r in odd.select(
        "text", language_of("text", model).alias("p")).collect()}
    assert {t for t, lang in found.items() if lang == "und"} == {None, "", " \t\n", "!?"}
    assert set(found.values()) <= {"aa", "bb", "und"}
    empty = fit_language_filters(none)
    assert odd.select(language_of("text", empty)["lang"].alias("l")).distinct().collect() == [("und",)]


def test_toxicity(spark, odd, none):
    texts = [sentence(i) + (" dreadful" if i % 4 == 0 else "") + " " + sentence(-i)
             for i in range(400)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = fit_toxicity(docs, labels.where("doc_id < 300"))
    scores = {r[0]: r[1] for r in docs.select("doc_id", toxicity_of("text", model)).collect()}
    assert all((s >= 0.7) == (i % 4 == 0) for i, s in scores.items() if i >= 300)
    assert all(0 <= r[0] < 0.7 for r in odd.select(toxicity_of("text", model)).collect())
    nothing = fit_toxicity(docs, labels.where("toxic = 1"))
    assert max(r[0] for r in docs.select(toxicity_of("text", nothing)).collect()) < 0.01
    assert none.select(toxicity_of("text", model)).count() == 0


def test_toxicity_ratios_match_a_direct_calculation(spark):
    # "dreadful" and "awful" are made up as the words of toxic texts.
    draw = random.Random(5)
    rows = [(sentence(i, 30, WORDS[:6]) + draw.choice([" dreadful river", " awful", ""]) * (i % 3 == 0),
             int(i % 3 == 0)) for i in range(600)]
    model = learn_models(spark.createDataFrame(rows, "text string, toxic int"))
    pairs: dict[tuple[str, str], list[int]] = {}
    for text, toxic in rows:
        words = ["", *text.split()]
        for pair in set(zip(words, words[1:])):
            pairs.setdefault(pair, [0, 0])[toxic] += 1
    total = [sum(n[c] for n in pairs.values()) for c in (0, 1)]

    def ended(w, c):
        return sum(n[c] for pair, n in pairs.items() if pair[1] == w)

    held = [sum(max(ended(w, c) - 2, 0) for w in {p[1] for p in pairs}) for c in (0, 1)]
    spread = (2 - held[0] / total[0] - held[1] / total[1]) / 2 / (len(pairs) + 200)

    def chance(before, word, c):
        after = {pair: n for pair, n in pairs.items() if pair[0] == before}
        kept = {pair: [max(k - 50, 0) for k in n] for pair, n in after.items()}
        both = sum(map(sum, kept.values()))
        seen = both / max(sum(map(sum, after.values())), 1)
        kinds = sum(pair[1] == word for pair in pairs)
        alone = max(ended(word, c) - 2, 0) / total[c] + spread * (kinds + 200)
        if not both:
            return alone
        own = kept.get((before, word), [0, 0])
        return (seen * (own[c] + 200 * sum(own) / both) / (sum(k[c] for k in kept.values()) + 200)
                + (1 - seen) * alone)

    for text in ("river dreadful river stone", "awful", "lamp green unseen river quiet"):
        words = ["", *text.split()]
        ratios = [np.log(chance(*pair, 1) / chance(*pair, 0)) for pair in zip(words, words[1:])]
        assert model.contrasts(pa.array([text]))[0] == pytest.approx([max(ratios), np.mean(ratios)])


def test_toxicity_keeps_the_natural_ratio_in_small_samples(spark):
    # An eighth of the texts is toxic; as many ordinary ones hold the same word.
    texts = [sentence(i, 12) + (" dreadful" if i % 8 < 2 else "") for i in range(6000)]
    docs = table(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic"))
    means = []
    for most in (6000, 750):
        score = toxicity_of("text", fit_toxicity(docs, labels, texts_per_class=most))
        means.append(docs.where("doc_id % 8 < 2").select(F.avg(score)).first()[0])
    assert means[0] == pytest.approx(0.5, abs=0.1)
    assert means[1] == pytest.approx(means[0], abs=0.15)


def test_scores_beat_token_counts_on_held_out_texts(spark, odd, none):
    other = [w[::-1] + "en" for w in WORDS]
    texts = [sentence(i, 60, WORDS if i % 2 else other) for i in range(300)] + ["unseen words", None]
    rows = {r["doc_id"]: r for r in score_texts(table(spark, texts), F.col("doc_id") < 200).collect()}
    count: dict[str, int] = {}
    for t in texts[:200]:
        for w in [*t.lower().split(), "<end>"]:
            count[w] = count.get(w, 0) + 1
    total, kinds = sum(count.values()), len(count)
    for i in (0, 250, 300, 301):
        words = [*(texts[i] or "").lower().split(), "<end>"]
        base = sum(np.log10((count.get(w, 0) + 1) / (total + kinds + 1)) for w in words)
        assert (rows[i]["n_tokens"], rows[i]["train_tokens"]) == (len(words), total)
        assert rows[i]["n_known"] == sum(w in count for w in words)
        assert rows[i]["base_score"] == pytest.approx(base)
    assert all(rows[i]["score"] > rows[i]["base_score"] for i in range(200, 300))
    assert all(r["score"] <= 0 for r in score_texts(odd, F.lit(True)).collect())
    assert {r["score"] for r in score_texts(table(spark, [""]), F.lit(False)).collect()} != {None}
    assert score_texts(none, F.lit(True)).count() == 0


def test_scores_learn_from_every_text_whatever_its_id(spark):
    texts = [sentence(i, 12 + i % 30, WORDS[i % 3:]) for i in range(3000)]
    docs = table(spark, texts)
    first, second = ([r["score"] for r in score_texts(rows, F.lit(True)).orderBy("doc_id").collect()]
                     for rows in (docs, docs.withColumn("doc_id", F.col("doc_id") + 50_000)))
    assert first == pytest.approx(second, rel=1e-6)


def test_gibberish_takes_more_bits_than_prose(spark):
    draw = random.Random(7)
    junk = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789", k=draw.choice([7, 64])))
                     for _ in range(30)) for _ in range(20)]
    # Words like those of the corpus, but new to it, lie in between.
    new = [" ".join(draw.choice(WORDS)[:3] + draw.choice(WORDS)[-3:] for _ in range(60)) for _ in range(20)]
    texts = [sentence(i, 300) for i in range(120)] + new + junk
    rows = {r["doc_id"]: r["bits_per_byte"]
            for r in score_texts(table(spark, texts), F.col("doc_id") < 100).collect()}
    prose, made_up, random_letters = (max(rows[i] for i in range(100, 120)),
                                      [rows[i] for i in range(120, 140)], min(rows[i] for i in range(140, 160)))
    assert prose < min(made_up) and max(made_up) < random_letters and random_letters > 4


def test_neighbours_match_all_products(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 8)).round(2).tolist()
    vectors[7:40] = [vectors[7]] * 33
    vectors[50:54] = [None, [1.0, None], [float("nan")] * 8, [float("inf")] * 8]
    vectors[60] = vectors[60][:5]
    rows = [(i, v, 1) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame([*rows, rows[9]], "vec_id long, embedding array<double>, cell int")
    got = [tuple(r) for r in top_inner_products(frame, F.col("vec_id") % 10 == 0, k=5)
           .orderBy("query_id", "rank").collect()]
    whole = {i: np.floor(1024 * np.array(v + [0.0] * (8 - len(v)))).astype(int)
             for i, v in enumerate(vectors) if i not in range(50, 54)}
    want = []
    for q in [i for i in whole if i % 10 == 0]:
        best = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert got == want
    assert top_inner_products(frame.limit(0), F.lit(True)).count() == 0
    assert top_inner_products(frame.where("vec_id < 3"), F.lit(True)).count() == 6


def test_urls(spark):
    rules = [Rule(True, "org", "/"), Rule(False, "example.org", "/es/"), Rule(False, "com", "/de/")]
    good = [f"https://a{i}.example.org/en/{i}" for i in range(60)]
    bad = [f"http://B{i}.Example.COM/de/{i}?q=/x#y" for i in range(60)]
    rest = ["http://x.example.org/es/1", "http://x.net/en/5", "http://x.com.example.net/de/5", None,
            "no address", "http://org", "x://org/?://com/de/", "https://user@ORG/\n/a"]
    urls = [*good, *bad, *rest, rest[1]]
    pages = spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)],
                                  "page_id long, url string, rule string")
    got = {r["page_id"]: r for r in judge_urls(pages, rules).collect()}
    assert {(got[i]["rule"], got[i]["verdict"]) for i in range(60)} == {("org/", "allow")}
    assert {(got[i]["rule"], got[i]["verdict"]) for i in range(60, 120)} == {("com/de/", "block")}
    assert (got[60]["host"], got[60]["path"]) == ("b0.example.com", "/de/0")
    assert [got[120 + i]["rule"] for i in range(8)] == [
        "example.org/es/", None, None, None, None, None, "org/", None]
    assert (got[121]["verdict"], got[122]["verdict"]) == ("allow", "block")
    assert (got[123]["host"], got[123]["path"], got[124]["host"]) == ("", "", "")
    assert (got[127]["host"], got[127]["path"]) == ("user@org", "/\n/a")
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert pages.select(host_of(F.col("url")), path_of(F.col("url"))).count() == len(urls)
    single = fit_url_model(pages.withColumn("ok", F.lit(False)), "url", "ok")
    assert single.threshold > 0


def test_source_mix(spark, odd, none):
    texts = [sentence(i, 10) for i in range(400)]
    docs = table(spark, texts, ["aa"] * 300 + ["bb"] * 80 + ["cc"] * 20,
                 ["s1"] * 200 + ["s2"] * 200)

    def mixed(**options):
        chosen = mix_sources(docs, [F.col("lang"), F.col("source")],
                             [{"aa": 1, "bb": 1, "cc": 2}, {}], seed=3, **options)
        assert chosen.columns == [*docs.columns, "epochs"]
        sums = chosen.groupBy("lang").agg(F.sum(word_count(F.col("text")) * F.col("epochs")))
        return {r[0]: r[1] for r in sums.collect()}, chosen

    sums, chosen = mixed(max_epochs=4)
    # cc has 200 words for a target of 2000; what it lacks at four epochs goes to aa and bb.
    assert sums == {"aa": 1600, "bb": 1600, "cc": 800}
    again = mixed(max_epochs=4)[1]
    assert sorted(chosen.select("doc_id", "epochs").collect()) == sorted(
        again.select("doc_id", "epochs").collect())
    assert mixed(max_epochs=1, budget_share=0.5)[0] == {"aa": 1000, "bb": 800, "cc": 200}
    assert mixed(max_epochs=1)[0] == {"aa": 3000, "bb": 800, "cc": 200}
    kept = mix_sources(odd, [F.col("lang")], [{}], max_epochs=1).select("doc_id").collect()
    assert {r[0] for r in kept} == {3, 4, 5, 6, 7, 8, 0}
    assert mix_sources(none, [F.col("lang")], [{}]).count() == 0


def test_prefix_hashes():
    one, other = PrefixHashes("the cat sat on the mat"), PrefixHashes("a cat sat on a mat")
    assert one.span(0, 4) == one.span(15, 19) != one.span(1, 5)
    assert one.common_extension(4, other, 2) == len("cat sat on ")
    assert one.common_extension(0, one, 0) == one.size
    assert PrefixHashes("").fingerprint() == PrefixHashes("").fingerprint()
    long = sentence(1, 400)
    near, far = long.replace("lamp", "LAMP", 2), sentence(2, 400, [w.upper() for w in WORDS])
    prints = [PrefixHashes(t).fingerprint() for t in (long, near, far)]
    assert likeness(prints[0], prints[1]) > 0.7 > 0.2 > likeness(prints[0], prints[2])
    for text, edited, other in (("abcdefghijklmnopqrst", "abcdefghijKLMNOPQRST", "01234567890123456789"),
                                ("river", "riXYZ", "01234")):
        same, near, far = (PrefixHashes(t).fingerprint() for t in (text, edited, other))
        assert likeness(same, near) > 0.05 > likeness(same, far)


def test_edits(spark, odd, none):
    texts = [*ODD, *[sentence(i, i) for i in range(40)]]
    got = {r["doc_id"]: r for r in fingerprint_edits(table(spark, texts).repartition(5)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (got[i]["n_chars"], got[i]["edited_text"]) == (len(text), edited)
        assert got[i]["fingerprint"] == PrefixHashes(text).fingerprint()
        assert got[i]["kept_chars"] == len(os.path.commonprefix([text, edited]))
    assert fingerprint_edits(odd).count() == len(ODD) + 1
    assert fingerprint_edits(none).count() == 0


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>one</p>", "<p>two</p>", "<p>one</p>", None, "", "WARC/1.1\r\nWARC-Type: x\r\n\r\n",
            "é\r\n\r\nWARC/1.1\r\n", "<p>one</p>", "x" * 300_000]
    rows = [(i, None if i == 1 else f"http://e.org/{i} \n", h, "d") for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    write_archives(pages, str(tmp_path / "all"))
    got = {r["id"]: r for r in read_archives(spark, str(tmp_path / "all")).collect()}
    first = {}
    for i, h in enumerate(html):
        source = first.setdefault(h or "", i)
        kind, payload, refers = (("response", h or "", None) if source == i else
                                 ("revisit", None, source))
        assert (got[i]["record_type"], got[i]["payload"], got[i]["refers_to"]) == (
            kind, payload, refers)
    assert (got[0]["url"], got[1]["url"]) == ("http://e.org/0%20%20", None)
    write_archives(pages, str(tmp_path / "long"), least_bytes=11)
    assert read_archives(spark, str(tmp_path / "long")).where("refers_to is null").count() == 9
    write_archives(pages.limit(0), str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).count() == 0


# Two words whose letters differ everywhere, but whose polynomial sums agree modulo 2**64.
TWINS = ["".join(letters[i.bit_count() % 2] for i in range(1 << 11)) for letters in ("ab", "ba")]


def test_words_with_equal_sums_stay_apart():
    data = np.frombuffer("".join(TWINS).encode(), np.uint8)
    starts, ends = np.array([0, 2048]), np.array([2048, 4096])
    assert len(set(span_hashes(data, starts, ends).tolist())) == 2
    at, where = distinct_spans(np.tile(data, 2), np.arange(0, 8192, 2048), np.arange(2048, 8193, 2048))
    assert (at.tolist(), where.tolist()) in (([0, 1], [0, 1, 0, 1]), ([1, 0], [1, 0, 1, 0]))


def test_packing_keeps_every_token(spark, none):
    from tokenizers import Tokenizer
    definition = tokenizer_definition()
    exact = Tokenizer.from_str(definition)
    draw = random.Random(5)
    signs = ["word", "Don't", " ", "  ", "\n", "\n\n", "\t", ".", ",", "é", "\u00a0", "\u3000", "漢",
             "😀", "12", "<|endoftext|>", "'s", "\r\n", ")", "\u2003", "\x1c"]
    texts = [*ODD, *["".join(draw.choices(signs, k=draw.randrange(60))) for _ in range(400)],
             *TWINS]
    pieces = pack_documents(table(spark, texts), definition).collect()
    found: dict[int, dict[int, bytes]] = {}
    bins: dict[int, list] = {}
    for p in pieces:
        assert p["length"] == len(p["ids"]) // 4 > 0
        found.setdefault(p["doc_id"], {})[p["start"]] = bytes(p["ids"])
        bins.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for i, text in enumerate(texts):
        ids = [*exact.encode(text or "", add_special_tokens=False).ids, 0]
        want = np.array(ids, "<u4").tobytes()
        got = b"".join(part for _, part in sorted(found[i].items()))
        assert zlib.crc32(got) == zlib.crc32(want) and got == want, text
    for parts in bins.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    assert pack_documents(none, definition).count() == 0
