"""What the queries return for the sample tables: digests, held-out rows and verdicts against plain Python."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest
from sentencepiece import SentencePieceProcessor

from ledgerlens.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {row.doc_id: row.text or "" for row in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests_equal_the_tokenizer(spark, folder, texts):
    tokenizer = SentencePieceProcessor(model_file=queries.tokenizer_file())
    expected = {}
    for id, text in texts.items():
        ids = tokenizer.encode(text, add_eos=True)
        expected[id] = (len(ids), sha256(" ".join(map(str, ids))), sha256(tokenizer.decode(ids)))
    found = queries.token_digests(spark, folder).collect()
    assert {row.doc_id: (row.n_tokens, row.ids_sha256, row.decoded_sha256) for row in found} == expected


def test_toxicity_is_learned_from_other_rows(spark, folder, texts):
    found = queries.toxic_documents(spark, folder).collect()
    assert {row.doc_id: row.held_out for row in found} == {id: zlib.crc32(str(id).encode()) % 4 == 2 for id in texts}
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in found)
    toxic = {row.doc_id: row.toxic for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    judged = [row.predicted == toxic[row.doc_id] for row in found if row.held_out and toxic.get(row.doc_id) is not None]
    assert sum(judged) >= 0.9 * len(judged) > 0


def test_contamination_equals_trying_every_window(spark, folder, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))

    items_of = {}  # window -> items that hold it
    for row in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        item = words(row.text)
        for at in range(max(1, len(item) - 9) if item else 0):
            items_of.setdefault(tuple(item[at:at + 10]), set()).add(str(row.item_id))
    lengths = {len(window) for window in items_of}
    expected = {}
    for id, text in texts.items():
        said, hit, items = words(text), set(), set()
        for length in lengths:
            for at in range(len(said) - length + 1):
                if found := items_of.get(tuple(said[at:at + length])):
                    hit.update(range(at, at + length))
                    items |= found
        expected[id] = (len(said), len(hit), len(items), sha256(",".join(sorted(items))), bool(hit))
    found = queries.benchmark_contamination(spark, folder).collect()
    assert {row.doc_id: (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) for row in found} == expected
    assert any(row.contaminated for row in found)


def test_page_verdicts_equal_the_rules(spark, folder):
    def judge(url):
        host = path = ""
        if url and "://" in url:
            host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1], re.S).groups()
            host = re.sub("[A-Z]", lambda letter: letter[0].lower(), host)
        fits = [(len(rule_host), len(rule_path), rule_host + rule_path, verdict)
                for rule_host, rule_path, verdict in queries.CRAWL_RULES
                if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(rule_path)]
        return host, path, *(max(fits)[2:] if fits else (None, None))

    urls = {row.page_id: row.url for row in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    found = {row.page_id: row for row in queries.crawl_verdicts(spark, folder).collect()}
    assert set(found) == set(urls)
    for id, url in urls.items():
        host, path, rule, verdict = judge(url)
        row = found[id]
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == verdict if rule else row.verdict in ("allow", "block")
