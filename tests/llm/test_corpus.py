"""Corpus operators against brute force, library results and exact round trips, on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import pytest

import corpus_pipeline
from strata.llm import (byte_bpe, decontaminate, hashing, jaccard, language, quality, sharding, token_counts, toxicity,
                        urls, warc)
from strata.llm.common import read_vocabulary

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards mix strange potions in a dark old tower"
# Made-up texts: null, empty, blank, one word, repeats, other scripts, and one very long word.
TEXTS = [None, "", " \n\t ", "one", PROSE, PROSE, PROSE + " tonight", "a b c d e f a b c d e f a b c d e", "naïve café ÉTÉ's 123 !!",
         "日本語 テキスト", "x" * 3000, "line one\nline one\n\n#$%"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", "host", t) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words string")


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_quality_measures(docs):
    out = by_id(quality.judge(docs))
    assert [out[i]["n_words"] for i in range(5)] == [0, 0, 0, 1, 20]
    assert out[7]["n_repeat_words"] == 17 and out[7]["base_failed"]
    assert out[11]["n_dup_lines"] == 1 and out[11]["n_symbols"] == 3
    assert not out[4]["base_failed"]


def test_a_failing_host_takes_its_documents_along(spark):
    rows = [(i, PROSE if i % 10 == 0 else "short", "bad") for i in range(200)] + [(1000 + i, PROSE, "good") for i in range(200)]
    out = by_id(quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert not out[0]["base_failed"] and not out[0]["kept"] and out[1000]["kept"]


def test_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(3000).selectExpr("id AS doc_id", "cast(id AS string) AS text")
    out = sharding.place(rows, sharding.even_tree(40), sharding.even_tree(41)).collect()
    moved = [r for r in out if r["shard"] != r["grown_shard"]]
    assert moved and {r["grown_shard"] for r in moved} == {40}
    for shard in range(40):
        slots = sorted(r["slot"] for r in out if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["text_crc32"] == zlib.crc32(str(r["doc_id"]).encode()) for r in out)


def test_url_rules(spark):
    given = [None, "no address", "http://a.example.org/es/1", "http://EXAMPLE.org/en/12?x", "http://x.com/de/3#t", "http://x.net/en/5"] * 5
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    out = by_id(urls.judge(pages), "page_id")
    assert [out[i]["rule"] for i in range(6)] == [None, None, "example.org/es/", "example.org/en/1", "com/de/", None]
    assert out[0]["host"] == "" and out[0]["verdict"] == "allow" and out[3]["path"] == "/en/12"


def test_benchmark_passages_are_found(spark, docs):
    words = PROSE.split()
    items = spark.createDataFrame([("b", " ".join(words[3:14])), ("a", "Lazy DOG"), ("c", None), ("d", "not in there at all")],
                                  "item_id string, text string")
    out = by_id(decontaminate.find_leaks(docs, items))
    assert out[4]["n_hit"] == 11 and out[4]["n_items"] == 2
    assert out[4]["items_sha256"] == hashlib.sha256(b"a,b").hexdigest()
    assert not out[0]["contaminated"] and not out[7]["contaminated"] and len(out) == len(TEXTS)


def test_archives_round_trip(spark, tmp_path):
    payloads = ["<p>one</p>\r\n\r\nmore", None, "<p>one</p>\r\n\r\nmore", "é", ""]
    pages = spark.createDataFrame([(i, f"http://h/{i}\n", p) for i, p in enumerate(payloads)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "warc"))
    out = by_id(warc.read_archives(spark, str(tmp_path / "warc")), "record_id")
    for i, p in enumerate(payloads):
        raw, row = (p or "").encode(), out[f"<urn:page:{i}>"]
        assert row["payload_bytes"] == len(raw)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode()
    assert out["<urn:page:2>"]["refers_to"] == "<urn:page:0>" and out["<urn:page:4>"]["refers_to"] == "<urn:page:1>"


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY))
    out = by_id(token_counts.count_tokens(docs, read_vocabulary(token_counts.VOCABULARY)))
    assert [out[i]["n_tokens"] for i in range(len(TEXTS))] == [
        len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]


def test_byte_bpe_equals_the_library_and_decodes(docs):
    import tiktoken
    ranks = read_vocabulary(byte_bpe.RANKS)
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    table = {base64.b64decode(a): int(b) for a, b in map(str.split, ranks.splitlines())}
    library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    out = by_id(byte_bpe.decode_ids(byte_bpe.encode_texts(docs, ranks), ranks))
    for i, t in enumerate(TEXTS):
        assert out[i]["ids"] == library.encode_ordinary(t or "") and bytes(out[i]["decoded"]) == (t or "").encode()


def test_a_word_of_more_than_eight_megabytes_is_encoded():
    codec = byte_bpe.Codec(read_vocabulary(byte_bpe.RANKS))
    # A made-up word of a letter that no token joins to another, and an ordinary one.
    word = "\U00020000" * (1 + (1 << 21))
    long, short = codec.encode([word, "grobnik"])
    assert len(long) == len(word.encode()) and codec.decode([long, short]) == [word.encode(), b"grobnik"]


def test_near_copies_share_a_group(docs):
    out = by_id(jaccard.join_similar(docs))
    assert out[6]["component_id"] == out[5]["component_id"] == 4
    assert all(out[i]["component_id"] == i for i in range(len(TEXTS)) if i not in (5, 6, 2))
    assert [out[i]["n_shingles"] for i in range(5)] == [0, 0, 0, 1, 16]


def test_shingles_ignore_letter_case_and_place():
    a, b = jaccard.shingle_sets(["A b C d e f", "zz a B c D e"])
    assert len(set(a) & set(b)) == 1
    assert len(hashing.gram_hashes(a.view("u1"), 99)) == 0


def test_languages_fuse_evidence(spark):
    # Made-up sentences in two languages; the last rows have no or little text of their own.
    rows = [(i, f"the house and the garden of number {i}", "en", "a.example.uk") for i in range(40)]
    rows += [(100 + i, f"das haus und der garten von nummer {i}", "de", "b.example.de") for i in range(40)]
    rows += [(200, "der garten", None, None), (201, None, "en", "a.example.uk"), (202, "the garden", "de", "a.example.uk")]
    out = by_id(language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
                                  "doc_id", "text", "lang", "source"))
    assert out[0]["language"] == "en" and out[100]["language"] == "de" and out[200]["language"] == "de"
    assert out[201]["language"] is None and not out[201]["kept"] and len(out) == 83


def test_rare_languages_are_learned(spark):
    # Made-up sentences: two languages of three texts each, one of them in a script of its own, beside a common one.
    rows = [(i, f"the house and the garden of number {i}", "en", "a.example.uk") for i in range(40)]
    rows += [(100 + i, f"la casa y el jardín del número {i}", "es", "a.example.uk") for i in range(3)]
    rows += [(200 + i, f"дом и сад под номером {i}", "ru", "b.example.ru") for i in range(3)]
    rows += [(300, "сад и дом", None, None), (301, "el jardín y la casa", None, None), (302, "漢字仮名交じり文の庭と家", None, None)]
    out = by_id(language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
                                  "doc_id", "text", "lang", "source"))
    assert all(out[i]["language"] == declared and out[i]["kept"] for i, _, declared, _ in rows[:46])
    assert out[300]["language"] == "ru" and out[301]["language"] == "es" and not out[302]["kept"]


def test_other_evidence_counts_before_a_text_is_rejected(spark):
    # Made-up sentences; the last two are the same short text, once on a host that speaks for a language.
    rows = [(i, f"the house and the garden of number {i}", "en", "a.example.uk") for i in range(40)]
    rows += [(100 + i, f"дом и сад под номером {i}", "ru", "b.example.ru") for i in range(3)]
    rows += [(200, "Эхо цеха", None, "b.example.ru"), (201, "Эхо цеха", None, None)]
    out = by_id(language.identify(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
                                  "doc_id", "text", "lang", "source"))
    assert out[200]["language"] == "ru" and out[200]["kept"] and not out[201]["kept"]


def test_page_languages_use_the_html_tag_and_the_address(spark):
    # Made-up pages; the last two say the same, and only the suffix of their addresses differs.
    rows = [(i, f"http://a.one.es/{i}", f'<html lang="es"><script>the</script><p>la casa y el jardín {i}</p></html>') for i in range(20)]
    rows += [(100 + i, f"http://b.two.fr:80/{i}", f'<html lang="fr"><p>la maison et le jardin {i}</p></html>') for i in range(20)]
    rows += [(200, "http://c.three.es/", "<html><p>la</p></html>"), (201, "http://d.four.fr/", "<html><p>la</p></html>")]
    out = by_id(language.identify_pages(spark.createDataFrame(rows, "page_id long, url string, html string")), "page_id")
    assert out[0]["declared"] == out[0]["language"] == "es" and out[100]["declared"] == out[100]["language"] == "fr"
    assert out[200]["language"] == "es" and out[201]["language"] == "fr"


def test_stages_judge_rows_without_an_id_and_with_the_same_one(spark, tmp_path):
    # Made-up sentences: two rows without an id, and one row that occurs twice.
    rows = [(None, PROSE, "en", "host"), (None, f"nobody {PROSE[::-1]}", "en", "host"), (7, PROSE.upper() + " ONCE", "en", "host"),
            (8, "a twice told tale of two cities", "en", "host"), (8, "a twice told tale of two cities", "en", "host")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    spark.createDataFrame([("a", "told tale of two")], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def left(stage):
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        return sorted((r["doc_id"] or 0, r["text"]) for r in out.collect())

    texts = [(r[0] or 0, r[1]) for r in rows]
    assert left(corpus_pipeline.keep_known_languages) == sorted(texts)
    assert left(corpus_pipeline.keep_one_of_each_group) == sorted(texts[1:4])
    assert left(corpus_pipeline.drop_benchmark_leaks) == sorted(texts[:3])


def test_toxicity_learns_made_up_insults():
    clean = [f"{PROSE} number {i}" for i in range(60)]
    toxic = [f"{PROSE} you {w} number {i}" for i in range(20) for w in ("grobnik", "snarfle", "blorgon")]
    model = toxicity.train(clean + toxic, toxicity.np.array([0.0] * 60 + [1.0] * 60), steps=60)
    scores = toxicity.Scorer(model).score([PROSE, PROSE + " you snarfle", None, ""])
    assert scores[0] < 0.3 < scores[1] and scores[2] == scores[3] == 0


def test_items_without_a_key_still_hit(spark, docs):
    items = spark.createDataFrame([(None, PROSE), ("a", "lazy dog")], "item_id string, text string")
    out = by_id(decontaminate.find_leaks(docs, items))
    assert out[4]["n_hit"] == 20 and out[4]["n_items"] == 2 and out[4]["items_sha256"] == hashlib.sha256(b"a").hexdigest()


def test_long_labelled_texts_teach_too(spark):
    # Made-up texts: all of class 1 are long.
    rows = [(i, "mild " * 2000 if i % 2 else f"snarfle {i} " * 2000, i % 2 == 0) for i in range(40)]
    texts = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows], "doc_id long, toxic int")
    sample = toxicity.sample_labelled(texts, labels, "doc_id", "text", "toxic")
    assert sorted(sample["label__"]) == [0] * 20 + [1] * 20 and sample["text__"].str.split().str.len().max() <= toxicity.TEACHING_WORDS
    model = toxicity.train(sample["text__"].tolist(), sample["label__"].to_numpy("float32"), steps=40)
    assert toxicity.Scorer(model).score(["snarfle 3 snarfle"])[0] > toxicity.Scorer(model).score(["mild mild"])[0]


@pytest.mark.parametrize("judge", [lambda d, s: quality.judge(d), lambda d, s: language.identify(d, "doc_id", "text", "lang", "source"),
                                   lambda d, s: decontaminate.find_leaks(d, s.createDataFrame([("i", "a b")], "item_id string, text string"))])
def test_empty_tables_give_no_rows(spark, judge):
    assert judge(spark.createDataFrame([], "doc_id long, text string, lang string, source string"), spark).collect() == []
