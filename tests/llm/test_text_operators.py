"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from edgecost.llm.components import connected_components
from edgecost.llm.decontamination import contaminated
from edgecost.llm.fingerprints import compare_with_edited
from edgecost.llm.near_duplicates import near_duplicates
from edgecost.llm.packing import pack_documents
from edgecost.llm.personal_data import find_personal_data
from edgecost.llm.quality import score_quality
from edgecost.llm.sharding import best_fit_decreasing, pack_into, shard_by_size
from edgecost.llm.token_counts import count_tokens
from edgecost.llm.tokens import encoder, tokenizer_path
from edgecost.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, component string, size long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(3, 8))) for _ in range(n)]


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], DOCS)


def test_personal_data_base_spans_and_discovery(spark):
    # made-up addresses and numbers
    seeds = [f"my client number {n} is new" for n in ("4111111111111111", "4012888888881881", "5555555555554444", "4222222222222220")]
    texts = ["a@b.com_x@c.org 1.2.3.4.5 300.1.1.1 é+1 (222) 333-4444", *seeds, "my client number 4111111111111112 is new", None]
    found = {r["doc_id"]: r for r in find_personal_data(frame(spark, texts), confidence=0.6).collect()}
    base = "email:0:7,email:7:15,ip:16:23,phone:37:54"
    assert found[0]["spans"] == base and found[0]["base_sha256"] == hashlib.sha256(base.encode()).hexdigest()
    assert found[1]["n_card"] == 1 and found[5]["n_card"] == 0 and found[5]["spans"] == "card:17:33"
    assert found[6]["spans"] == "" and found[6]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_contexts_of_secrets_find_others(spark):
    rng = random.Random(14)
    secret = lambda n: "a1" + "".join(rng.choice("0123456789abcdef") for _ in range(n - 2))  # made up, as are all texts here
    quoted = [f'{" ".join(words(rng, 3))} token = "{secret(40)}" {words(rng, 1)[0]}' for _ in range(12)]
    unseen, checksum = secret(24), secret(40)
    texts = [*quoted, f"a token = {unseen} b", f"the file {checksum} is whole", f'its name is "{checksum}" too', "a b 12 c"]
    found = {r["doc_id"]: r for r in find_personal_data(frame(spark, texts)).collect()}
    starts = [t.index('"') + 1 for t in quoted]
    assert [found[i]["spans"] for i in range(12)] == [f"secret:{s}:{s + 40}" for s in starts]
    assert found[12]["spans"] == "secret:10:34"
    assert [found[i]["spans"] for i in (13, 14, 15)] == ["", "", ""]
    assert all(r["base_sha256"] == hashlib.sha256(b"").hexdigest() for r in found.values())


def edits(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), []
    for _ in range(12):
        base = words(rng, 80)
        for edits in (0, 0, 1, 2, 3, 6):
            text = list(base)
            for at in rng.sample(range(80), edits):
                text[at] = "edit"
            texts.append(" ".join(text))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(76)} for t in texts]
    links = [[j for j, b in enumerate(sets) if j != i and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    found = {r["doc_id"]: r for r in near_duplicates(frame(spark, texts)).collect()}
    assert [found[i]["n_links"] for i in range(len(texts))] == [len(x) for x in links]
    for i, linked in enumerate(links):
        assert all(found[j]["class_id"] == found[i]["class_id"] for j in linked)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(5, 5), (None, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(41)} | {(i, 100) for i in range(100, 130)}


def test_leaks_are_found_and_others_left(spark):
    rng = random.Random(4)
    items = [" ".join(words(rng, 25)) + "\n" + " ".join(words(rng, k)) for k in (1, 2, 9)]
    texts = [" ".join([*words(rng, 333), i, *words(rng, 200)]) for i in items] + [items[0].split("\n")[0], " ".join(words(rng, 500))]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contaminated(frame(spark, texts), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(0, 0), (1, 1), (2, 2)]


def test_quality_on_held_out_rows(spark, data_dir):
    docs, labels = (spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{t}.parquet")) for t in ("documents", "labels"))
    scored = score_quality(docs, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored["predicted"] == scored["quality"]).mean() > 0.93


def test_shards_keep_groups_and_near_equal_sizes(spark):
    rng = random.Random(5)
    texts = ["copy " * 30] * 40 + [" ".join(words(rng, rng.randint(1, 60))) for _ in range(2000)]
    found = shard_by_size(frame(spark, texts), 8).toPandas()
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.min() and found[found.doc_id < 40].shard.nunique() == 1
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard")["slot"])
    assert best_fit_decreasing([6, 5, 4, 3, 2], 10) == ([0, 1, 0, 1, 1], 2)
    assert pack_into([90, 5, 5], 3) == [0, 1, 2] or len(set(pack_into([90, 5, 5], 3))) == 3


def test_token_counts_and_cache(spark, scratch_dir):
    path, cache = tokenizer_path("byte_bpe_50k.json"), f"{scratch_dir}/cache"
    texts = ["a  b\n\nc", None, "<|endoftext|> x", "a  b\n\nc", "x\x1cy " * 900]
    tokenizer = encoder(path).tokenizer
    want = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    for _ in range(2):
        found = {r["doc_id"]: r["n_tokens"] for r in count_tokens(frame(spark, texts), path, cache).collect()}
        assert [found[i] for i in range(5)] == want
        assert spark.read.parquet(cache).count() == 4


def test_pieces_have_the_whole_texts_ids():
    rng = random.Random(6)
    alphabet = [*" \t\n\x0b\x1c\x85\xa0 ́aA'sİΣςé1２一,.!", "<|endoftext|>", "'re", "Σ "]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(3000)]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        e = encoder(tokenizer_path(name))
        whole = [x.ids for x in e.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert [list(x) for x in e.encode(texts)] == whole and list(e.counts(texts)) == [len(x) for x in whole]


def test_packing_round_trip(spark):
    rng = random.Random(7)
    texts = [" ".join(words(rng, rng.choice([0, 3, 50, 900, 5000]))) for _ in range(60)]
    pieces = pack_documents(frame(spark, texts), tokenizer_path("word_bpe_49k.json"), 2).toPandas()
    ids = encoder(tokenizer_path("word_bpe_49k.json")).encode(texts)
    for doc_id, own in pieces.sort_values("start").groupby("doc_id"):
        want, at = np.append(ids[doc_id], 2).astype("<u4"), 0
        for p in own.itertuples():
            assert p.start == at and p.ids_crc32 == zlib.crc32(want[at : at + p.length].tobytes())
            at += p.length
        assert at == len(want) == own["doc_tokens"].iloc[0]
    for _, s in pieces.sort_values("offset").groupby("sequence_id"):
        total = s["length"].sum()
        assert list(s["offset"]) == [0, *s["length"].cumsum()[:-1]] and total <= 4096 and total & (total - 1) == 0


def test_fingerprints_and_edited_text(spark):
    rng = random.Random(8)
    texts = [" ".join(words(rng, 300)), "é" * 10, None, "same words here", "same words here"]
    found = {r["doc_id"]: r for r in compare_with_edited(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        cut = len(text) // 3
        assert found[i]["edited_sha256"] == hashlib.sha256((text[: len(text) - cut] + following[:cut]).encode()).hexdigest()
    assert found[4]["near_next"] == 1.0 and found[3]["fingerprint"] == found[4]["fingerprint"] and found[1]["near_next"] == 0.0


def test_url_rules_and_learned_templates(spark):
    rules = [("shop.org", "/", "allow"), ("shop.org", "/ads/", "block"), ("mall.com", "/x/1", "block")]
    urls = ["http://A.Shop.org/ads/1?q", "http://shop.org/b#c", "http://myshop.org/b", None, "no address"]
    urls += [f"http://mall.com/x/1{i}" for i in range(90)] + ["http://mall.com/x/77"]  # made up
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).toPandas().set_index("page_id")
    assert list(found.loc[[0, 1], "rule"]) == ["shop.org/ads/", "shop.org/"] and found.loc[0, "host"] == "a.shop.org"
    assert found.loc[2, "verdict"] == "allow" and found.loc[3, "host"] == "" and found.loc[4, "path"] == ""
    assert found.loc[95, "verdict"] == "block"
