"""The corpus operators on small made-up rows, against plain Python versions or exact round trips."""

from __future__ import annotations

import os
import random
import re
from itertools import product

import pytest

from ledgerlens.llm import (decontamination, dialogues, licenses, line_labels, main_text, near_duplicates,
                            sentencepieces, site_quality, toxicity, url_rules)

ODD_TEXTS = [None, "", " ", "one", "one\n\none", "\x00 é 漢 \U0001F600", "word " * 30_000]


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for a seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(words))


def documents(spark, texts):
    """Documents with columns whose names operators also use."""
    rows = [(number, text, "en", "here", "x") for number, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def brute_components(texts: list[str | None]) -> list[tuple[int, int]]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
        sets.append({tuple(words[at:at + 5]) for at in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for one in range(len(texts)):
        for other in range(one):
            both = len(sets[one] & sets[other])
            if both and 100 * both >= 75 * len(sets[one] | sets[other]):
                low, high = sorted((component[one], component[other]))
                component = [low if name == high else name for name in component]
    return [(len(found), name) for found, name in zip(sets, component)]


def test_near_duplicates_match_all_pairs(spark):
    draw, texts = random.Random(3), [*ODD_TEXTS, "Two words", "two  WORDS"]
    for group in range(6):
        base = prose(group, 120).split()
        for _ in range(12):  # copies with more and more changed words, some too many to be linked
            copy = list(base)
            for _ in range(draw.randint(0, 8)):
                copy[draw.randrange(120)] = prose(draw.randrange(10**6), 1)
            texts.append(" ".join(copy))
    found = near_duplicates.near_duplicate_components(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    expected = brute_components(texts)
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == dict(enumerate(expected))
    assert near_duplicates.near_duplicate_components(documents(spark, [])).count() == 0


def test_components_of_the_sample_documents_match_all_pairs(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").orderBy("doc_id")
    texts = [row.text for row in docs.collect()]
    numbered = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_components(numbered).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in found} == dict(enumerate(brute_components(texts)))


def test_texts_of_one_template_are_not_all_compared(spark):
    # Pages that differ in a fifth of their words are too different to be linked, though they share hundreds of shingles.
    texts = [f"{prose(9, 200)} {prose(1000 + page, 50)}" for page in range(60)]
    rows = spark.createDataFrame([(at, text) for at, text in enumerate(texts)], "id long, text string")
    members = spark.createDataFrame([(1, (at,)) for at in range(60)], "bucket long, member struct<id: long>")
    alone = spark.createDataFrame([], "node long, component long")
    assert near_duplicates._pairs_across(members, alone, rows).count() == 0


def test_benchmark_hits_match_brute_force(spark, monkeypatch):
    items = [(1, prose(1, 30)), (2, prose(2, 4)), (3, None), (3, "..."), (None, prose(5, 12)), (7, prose(1, 30))]
    texts = [*ODD_TEXTS, f"{prose(8, 9)}. {prose(1, 30).upper()}! end", prose(2, 4), f"É{prose(2, 4)}",
             f"{prose(9, 5)} {' '.join(prose(1, 30).split()[3:13])}, {prose(5, 12)}", " ".join(prose(1, 30).split()[:9])]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = []
    for text in texts:
        words, hit, found = word.findall(folded(text)), set(), set()
        for item, content in items:
            wanted = word.findall(folded(content))
            size = min(10, len(wanted))
            for first in range(len(wanted) - size + 1 if wanted else 0):
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == wanted[first:first + size]:
                        hit |= set(range(at, at + size))
                        found |= {str(item)} - {"None"}
        expected.append((len(words), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    spans = []
    for block, chunk in ((decontamination.BLOCK_CHARS, 9), (50, 10 ** 9), (50, 9)):  # one automaton, then several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        monkeypatch.setattr(decontamination, "CHUNK_CHARS", chunk)
        rows = decontamination.benchmark_hits(documents(spark, texts), benchmark).orderBy("doc_id").collect()
        assert [(row.benchmark_hits.n_words, row.benchmark_hits.n_hit, row.benchmark_hits["items"]) for row in rows] \
            == expected
        spans.append([row.benchmark_hits.spans for row in rows])
    assert spans[0] == spans[1] == spans[2]
    start, end = rows[len(ODD_TEXTS)].benchmark_hits.spans[0]
    assert texts[len(ODD_TEXTS)][start:end] == prose(1, 30).upper()


def test_words_in_several_windows_count_once(spark, monkeypatch):
    items = [(1, "a b"), (2, "c d"), (3, "a b x c d y z u v w")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (decontamination.BLOCK_CHARS, 5):  # one automaton, then several
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        hits = decontamination.benchmark_hits(documents(spark, [items[2][1]]), benchmark).first().benchmark_hits
        assert (hits.n_words, hits.n_hit, hits["items"]) == (10, 10, ["1", "2", "3"])


def test_pieces_cover_the_text_and_decode(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoder = sentencepieces.OffsetEncoder(file)
    draw = random.Random(5)
    texts = [*ODD_TEXTS, prose(1, 300), *("".join(draw.choices("ab  \n\t.▁é漢\x00,1", k=30)) for _ in range(300))]
    encoded = documents(spark, texts).select("doc_id", sentencepieces.encode(file)("text").alias("e"))
    for row in encoded.select("*", sentencepieces.decode(file)("e.ids").alias("back")).collect():
        text = texts[row.doc_id] or ""
        assert row.e.ids == encoder.processor.encode(text, add_eos=True)
        assert row.back == encoder.processor.decode(row.e.ids)
        assert b"".join(text.encode()[a:b] for a, b in zip(row.e.starts, row.e.ends)) == text.encode()


def test_character_map_matches_library():
    from sentencepiece import SentencePieceNormalizer, sentencepiece_model_pb2

    normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc")
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(normalizer.serialized_model_proto())
    mapping = sentencepieces.CharacterMap(model.normalizer_spec.precompiled_charsmap)
    for text in ("ﬁ ＡＢＣ ㍿ é", "ｶﾞ ½ x²"):
        letters, sources = mapping.apply(text.encode())
        assert "▁" + bytes(letters).decode().replace(" ", "▁") == normalizer.normalize(text)
        assert len(letters) == len(sources)


def test_toxic_sentences_are_found_from_text_labels(spark):
    # Made-up texts: an invented insult makes a text toxic.
    texts = [f"{prose(n, 8)}. {prose(n + 1, 4)} zorkface {prose(n + 2, 3)}. {prose(n + 3, 8)}." if n % 4 == 0
             else f"{prose(n, 8)}. {prose(n + 1, 9)}." for n in range(400)]
    model = toxicity.fit([(text, n % 4 == 0) for n, text in enumerate(texts[:200])])
    rows = documents(spark, texts[200:] + ODD_TEXTS).select("doc_id", toxicity.toxicity(model)("text").alias("t")).collect()
    for row in rows:
        toxic = row.doc_id < 200 and row.doc_id % 4 == 0
        assert (row.t.score >= toxicity.REJECT_FROM) == toxic
        assert ["zorkface" in texts[200 + row.doc_id][s.start:s.end] for s in row.t.offending] == [True] * toxic
    assert toxicity.fit([]).weights == {}


def test_long_clean_texts_are_not_toxic():
    # An invented insult is the only word with a weight.
    score = toxicity._scorer(toxicity.ToxicityModel({"zorkface": 14.0, "mild": 0.1}, -10.0))
    assert score("All is well. " * 100_000) == (0.0, [])
    assert score("All is well. " * 100_000 + "A mild day.")[0] < 0.001
    assert score("All is well. You zorkface!")[0] > 0.9


def test_site_quality_shrinks_sparse_sites(spark):
    junk = [(f"{'$$ '.join(prose(n, 40).split())}", 0) for n in range(60)]
    good = [(prose(n, 40), 1) for n in range(60)]
    weights = site_quality.fit([(site_quality.style(text), label) for text, label in junk + good])
    rows = [(text, "bad", "a") for text, _ in junk] + [(text, "fine", None) for text, _ in good] + [(prose(99, 40), None, "b")]
    docs = spark.createDataFrame(rows, "text string, source string, lang string")
    judged = site_quality.site_quality(docs, weights, "source", "lang").collect()
    assert len(judged) == len(rows)
    assert all(row.site_quality.keep == (row.source != "bad") for row in judged)
    rate = {row.source: row.site_quality.site_p for row in judged}
    assert rate["bad"] < rate[None] < rate["fine"]
    assert site_quality.site_quality(docs.limit(0), weights, "source", "lang").count() == 0


def test_line_labels_and_counts(spark):
    junk = "\n".join("### " + "&& ".join(prose(n, 12).split()) for n in range(3))
    known = [(f"{prose(n, 12)}\n{prose(n + 1, 12)}", 1) if n % 3 else (junk, 0) for n in range(60)]
    model = line_labels.fit([(line_labels.measures(text), label) for text, label in known])
    texts = [*ODD_TEXTS, prose(1, 60), junk, f"{prose(1, 20)}\n{prose(1, 20)}"]
    rows = documents(spark, texts).select("doc_id", line_labels.line_quality(model)("text").alias("q")).orderBy("doc_id")
    found = [row.q for row in rows.collect()][len(ODD_TEXTS):]
    assert [row.kept for row in found] == [True, False, False]
    assert (found[2].n_words, found[2].n_dup_lines, found[2].n_repeat_words, found[2].base_failed) == (40, 1, 40, True)


def test_joined_texts_are_cut_where_their_quality_changes():
    # Made-up texts: good ones are prose, poor ones are full of marks or written in capitals.
    def text(number: int, good: bool) -> str:
        lines = [prose(31 * number + line, 4 + (number + line) % 9) for line in range(1 + number % 4)]
        return "\n".join(lines if good else [line.upper().replace(" ", "!! ") if number % 3 else line.replace(" ", "&& # ") for line in lines])

    model = line_labels.fit([(line_labels.measures(text(n, n % 5 < 3)), int(n % 5 < 3)) for n in range(200)])
    right = 0
    for n in range(200, 300):
        parts = [text(n, n % 2 == 0), text(n + 100, n % 2 == 1)]
        labels = line_labels._judge(model)("\n".join(parts))[5]
        right += labels == [int(good) for good, part in zip((n % 2 == 0, n % 2 == 1), parts) for _ in part.split("\n")]
    assert right >= 90


def test_viterbi_finds_the_best_of_all_label_sequences():
    draw = random.Random(4)
    for _ in range(200):
        follows = tuple(tuple(draw.uniform(-2, 2) for _ in range(2)) for _ in range(2))
        scores = [draw.uniform(-3, 3) for _ in range(draw.randint(1, 7))]
        def total(labels):
            return (sum(score for score, label in zip(scores, labels) if label)
                    + sum(follows[one][other] for one, other in zip(labels, labels[1:])))
        best = max(product((0, 1), repeat=len(scores)), key=total)
        assert line_labels.viterbi(line_labels.LineModel((), follows), scores) == list(best)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>a &amp; b<br>c", "a & b c"),
    ("<nav><a href=/>Home</a></nav><article><h1>Title</h1><p>It  is\nso.<p>Yes</article><footer>Us</footer>",
     "Title\nIt is so.\nYes"),
    ("<script>var a='<p>';</script><div class='comments'><p>First to say it!</p></div><p>Text of the page.</p>",
     "Text of the page."),
    (f"<nav>{'<div>' * 300}<a href=/>Home</a></nav><p>Text of the page.</p>", "Text of the page."),
    ("<body class='has-sidebar'><p>Boats left the harbour at dawn.</p><p>All came back.</p>",
     "Boats left the harbour at dawn.\nAll came back."),
    ("<div class='sidebar-right'><article><h2 id='search-methods'>Search methods</h2><p>We asked around.</p>"
     "<section id='related-work'><h2>Related work</h2><p>Two earlier studies asked fewer people.</p></section>"
     f"<div class='search-tips'><p>Ask old people first, {'and then others, ' * 9}too.</p></div></article>"
     "<div class='comments'><article><p>Well done!</p></article></div></div>",
     "Search methods\nWe asked around.\nRelated work\nTwo earlier studies asked fewer people.\n"
     f"Ask old people first, {'and then others, ' * 9}too."),
    ("<form id='aspnetForm'><div><h1>Rain</h1><p>The river rose by two metres over night.</p><p>No one was hurt.</p></div></form>",
     "Rain\nThe river rose by two metres over night.\nNo one was hurt."),
    ("<div class='widget content'><p>The river rose by two metres over night.</p><p>No one was hurt.</p></div>",
     "The river rose by two metres over night.\nNo one was hurt."),
    ("<div><h1>Rain</h1><p>The river rose by two metres over night, and the old bridge had to be closed to all traffic.</p>"
     "<p><a href=/r>The full report</a></p></div>",
     "Rain\nThe river rose by two metres over night, and the old bridge had to be closed to all traffic.\nThe full report"),
    *[(f"<h1>Rain</h1><p>The river rose by two metres over night, and the old bridge had to be closed.</p><div {name}>"
       "<p>My cellar is full of water, and the fire brigade has not come yet!</p><p>Same here.</p></div>",
       "Rain\nThe river rose by two metres over night, and the old bridge had to be closed.")
      for name in ("id='discussion'", "class='responses'", "class='user-reviews'", "class='gdpr'")],
])
def test_main_text(html, text):
    assert main_text._extractor(main_text.trained_tree())(html)[0] == text


def test_url_rules(spark):
    urls = {"http://WWW.Example.com/en/1?x": "allow", "http://a.example.com/en/": "block", "http://x.net/fr/#a": "block",
            "http://com": "allow", "no url": "allow", None: "allow"}
    pages = spark.createDataFrame([(url, "x") for url in urls] * 2, "url string, found string")
    rules = url_rules.rule_table(spark, [("com", "/", "allow"), ("example.com", "/en/", "block"),
                                         ("www.example.com", "/en/", "allow"), ("net", "/fr/", "block")])
    rows = url_rules.url_verdicts(pages, rules).collect()
    assert len(rows) == 12 and all(row.url_verdict.verdict == urls[row.url] for row in rows)
    assert {row.found for row in rows} == {"x"}
    assert {row.url_verdict.rule for row in rows} == {"www.example.com/en/", "example.com/en/", "net/fr/", None}


def test_verdicts_equal_trying_every_rule(spark):
    draw = random.Random(6)
    def host():
        return ".".join(draw.choices(("a", "b", "c", "ab"), k=draw.randint(1, 4)))
    def path():
        return "/" + "/".join(draw.choices(("x", "y", "xy", ""), k=draw.randint(0, 3)))
    rules = list({(host(), path()): draw.choice(("allow", "block")) for _ in range(40)}.items())
    urls = [f"http://{host()}{draw.choice((path(), ''))}{draw.choice(('', '?q=/x', '#/x'))}" for _ in range(500)]
    found = url_rules.url_verdicts(spark.createDataFrame([(url,) for url in urls], "url string"), url_rules.rule_table(
        spark, [(*place, verdict) for place, verdict in rules])).collect()
    assert len(found) == len(urls)
    for row in found:
        at, to = re.match("http://([^/?#]*)([^?#]*)", row.url).groups()
        fitting = [(len(name + start), len(name), verdict == "block", name + start, verdict) for (name, start), verdict in rules
                   if f".{at}".endswith(f".{name}") and to.startswith(start)]
        expected = max(fitting)[3:] if fitting else (None, "allow")
        assert (row.url_verdict.host, row.url_verdict.path, row.url_verdict.rule, row.url_verdict.verdict) == (at, to, *expected)


def test_notices_equal_comparing_all_lines(spark):
    draw = random.Random(7)
    templates = [(f"L{at}", " ".join(draw.choices("abcdef", k=draw.randint(3, 12)))) for at in range(12)]
    texts = []
    for _ in range(60):
        words = [draw.choice(templates)[1].split() for _ in range(draw.randint(1, 3))]
        for line in words:
            line[draw.randrange(len(line))] = draw.choice("abcdefg")
        texts.append("\n".join(" ".join(line).upper() for line in words))

    def pairs(text):
        words = text.lower().split()
        return set(zip(words, words[1:]))
    expected = {}
    for id, text in enumerate(texts):
        for number, line in enumerate(text.split("\n"), 1):
            likeness = [(-2 * len(pairs(line) & pairs(wanted)) / max(1, len(pairs(line)) + len(pairs(wanted))), name)
                        for name, wanted in templates]
            if -min(likeness)[0] >= licenses.LEAST_DICE:
                expected[id, number] = (min(likeness)[1], -min(likeness)[0])
    found = licenses.license_notices(documents(spark, texts), licenses.template_table(spark, templates)).where("kind = 'line'")
    assert {(row.doc_id, row.number): (row.license, row.dice) for row in found.collect()} == expected and len(expected) > 20


def test_counts_of_words_and_lines_equal_plain_ones():
    draw = random.Random(9)
    judge = line_labels._judge(line_labels.fit([]))
    for _ in range(300):
        text = "".join(draw.choices(["a", "b ", "é#", " ", "\n", "a b c d e ", "\x0b"], k=draw.randint(0, 40)))
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        windows = [tuple(words[at:at + 5]) for at in range(len(words) - 4)]
        twice = {at + step for at, window in enumerate(windows) if windows.count(window) > 1 for step in range(5)}
        again = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:at] for at, line in enumerate(lines))
        failed = len(words) < 10 or 100 * len(twice) > 20 * len(words)
        found = judge(text)
        assert found[:5] == (len(words), sum(map(len, words)), text.count("#"), again, len(twice)) and found[7] == failed


def test_license_notices(spark):
    texts = [*ODD_TEXTS, f"{prose(1, 30)}\nReleased under the MIT license!\n{prose(2, 9)}", licenses.TEMPLATES[3][1]]
    found = licenses.license_notices(documents(spark, texts + texts[-2:]), licenses.template_table(spark, licenses.TEMPLATES))
    assert sorted((row.doc_id - len(ODD_TEXTS), row.kind, row.number, row.license) for row in found.collect()) == [
        (0, "line", 2, "MIT"), (1, "line", 1, "MIT"), (2, "line", 2, "MIT"), (3, "line", 1, "MIT")]


def test_texts_that_share_an_id_keep_their_notices(spark):
    texts = [(id, f"Released under the MIT license\n{prose(at, 9)}") for id in (1, None) for at in (1, 2, 2)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = licenses.license_notices(docs, licenses.template_table(spark, licenses.TEMPLATES)).where("kind = 'line'")
    assert sorted(str(row.doc_id) for row in found.collect()) == ["1", "1", "None", "None"]


def test_license_notices_within_longer_texts(spark):
    notice = licenses.TEMPLATES[3][1]
    for start in ("The above copyright", "THE SOFTWARE IS"):
        notice = notice.replace(start, "\n\n" + start)
    texts = [f"{prose(1, 50)}.\n\n{notice}\n\n{prose(2, 50)}.",
             "The text is free to share. Released under the MIT License. See the last page.",
             f"{prose(3, 20)}. Released under\nthe MIT License. {prose(4, 20)}.", f"{prose(5, 20)}. {prose(6, 20)}."]
    found = licenses.license_notices(documents(spark, texts), licenses.template_table(spark, licenses.TEMPLATES)).collect()
    assert sorted((row.doc_id, row.kind, row.number, row.license, row.dice) for row in found if row.dice == 1) == [
        (0, "passage", 2, "MIT", 1.0), (1, "passage", 2, "MIT", 1.0), (2, "passage", 2, "MIT", 1.0)]
    assert {row.doc_id for row in found} == {0, 1, 2}


def test_every_participant_gets_a_view(spark):
    # An invented conversation.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Ho"), (1, 3, "ann", None),
            (1, 3, "ann", None), (1, 70, None, "Who?"), (2, 0, "system", "Alone")]
    views = dialogues.participant_views(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(row.speaker, row.part): row for row in views.collect()}
    assert set(found) == {("ann", 0), ("ann", 1), ("bob", 0), ("bob", 1)}
    assert [found["ann", 0].text[s.start:s.end] for s in found["ann", 0].trained] == ["Hi", ""]
    assert "<|user name=ann|>\nHi" in found["bob", 0].text and found["bob", 0].n_turns == 4


def test_parts_of_a_conversation_begin_with_context(spark, monkeypatch):
    monkeypatch.setattr(dialogues, "ROWS_PER_PART", 10)
    # An invented conversation: ann asks, bob answers.
    rows = [(1, 0, "system", "Be kind.")] + [(1, n, "bob" if n % 2 == 0 else "ann", f"say {n}") for n in range(1, 150)]
    views = dialogues.participant_views(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    bob = views.where("speaker = 'bob'").orderBy("part", "piece").collect()
    assert len(bob) == 7 + 7 + 3 and sum(row.n_turns for row in bob) == 150
    assert [row.text[s.start:s.end] for row in bob for s in row.trained] == [f"say {n}" for n in range(2, 150, 2)]
    assert all(row.text.startswith("<|system|>\nBe kind.<|end|>\n") for row in bob)
    start = next(row for row in bob if row.part == 1)
    assert re.findall(r"say \d+", start.text)[:5] == ["say 60", "say 61", "say 62", "say 63", "say 64"]
    assert start.text[start.trained[0].start:start.trained[0].end] == "say 64"


def test_many_messages_in_one_turn_are_split(spark, monkeypatch):
    # An invented conversation in which 700 messages have the same number, and some of them repeat.
    rows = [(1, 5, f"user {n % 2}", f"say {n}") for n in range(700)] * 2 + [(1, 4, "system", "Be kind.")]
    said = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    monkeypatch.setattr(dialogues, "ROWS_PER_PART", 100)
    one = dialogues.participant_views(said).where("speaker = 'user 1'").orderBy("piece").collect()
    assert len(one) == 8 and max(row.n_turns for row in one) < 110 and sum(row.n_turns for row in one) == 701
    trained = [row.text[s.start:s.end] for row in one for s in row.trained]
    assert sorted(trained) == sorted(f"say {n}" for n in range(1, 700, 2))
    whole = dialogues.participant_views(said, whole=True).collect()
    assert [(row.n_turns, len(row.trained)) for row in whole] == [(701, 350)] * 2


def test_no_messages_no_views(spark):
    said = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert dialogues.participant_views(said).count() == 0


def test_very_long_message(spark):
    text = "long " * 300_000
    said = spark.createDataFrame([(1, 0, "ann", text)], "conv_id long, turn long, role string, text string")
    view = dialogues.participant_views(said).first()
    assert view.text[view.trained[0].start:view.trained[0].end] == text


def test_every_template_is_told_from_the_others(spark):
    texts = [f"Made up for the test.\n{text}\nIt ends here." for _, text in licenses.TEMPLATES]
    found = licenses.license_notices(documents(spark, texts), licenses.template_table(spark, licenses.TEMPLATES))
    best = {}
    for row in found.collect():
        best[row.doc_id] = max(best.get(row.doc_id, (0, "")), (row.dice, row.license))
    assert [best[number] for number in range(len(texts))] == [(1.0, name) for name, _ in licenses.TEMPLATES]
