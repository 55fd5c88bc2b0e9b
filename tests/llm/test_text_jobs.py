"""Corpus jobs on small invented rows, with nulls, empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopwright.llm import decontamination, language, line_dedup, ngram_join, packing, pseudonyms, quality, repeated_passages, similar_sets

WORDS = [hashlib.md5(str(i).encode()).hexdigest()[:6] for i in range(4000)]


def prose(start: int, count: int) -> str:
    return " ".join(WORDS[start : start + count])


def table(spark, texts, columns="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), columns)


def test_packing_covers_every_token(spark):
    texts = [prose(0, 900), None, "", " " * 300_000 + "x\n", "It's 12 o'clock\n\n  now <|endoftext|> ½ ñandú 漢字", "a" * 3000]
    rows = packing.pack_documents(table(spark, texts), packing.default_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = b"".join(bytes(r.ids) for r in own)
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert ids == b"".join(x.to_bytes(4, "little") for x in expected)
        assert all(r.length & (r.length - 1) == 0 and r.length <= 1024 and r.doc_tokens == len(expected) for r in own)
    assert len({r.sequence_id for r in rows}) == len(rows)


def test_long_texts_are_tokenized_in_stretches(monkeypatch):
    encoding, text = packing.Encoder(packing.default_tokenizer()), prose(0, 500)
    whole = packing.token_ids(encoding, text)
    monkeypatch.setattr(packing, "CUT_CHARS", 100)
    assert len(list(packing.stretches(text))) > 5
    assert (packing.token_ids(encoding, text) == whole).all()


def test_languages_are_told_apart(spark):
    english, german = "the cat and the dog went to the old house by the river", "der hund und die katze gingen zum alten haus an den fluss"
    learn = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([(english, "en"), (german, "de"), (None, "en"), ("x", None)] * 5)], "doc_id long, text string, lang string")
    asked = table(spark, ["the river and the cat", "der alte hund und das haus", None, "", "½ 12² !"])
    found = {r.doc_id: r for r in language.predict_languages(asked, language.fit_languages(learn)).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    unlearned = language.fit_languages(learn.limit(0))
    assert {r.lang_pred for r in language.predict_languages(asked, unlearned).collect()} == {"und"}


def test_code_lengths_equal_a_plain_context_tree(monkeypatch):
    texts = {"en": [b"the cat and the hat", b"that cat"], "de": [b"der hut und der hund", "über".encode()]}
    counts = {lang: Counter() for lang in texts}
    for lang, own in texts.items():
        for text in own:
            padded = b" " * language.DEPTH + text
            for i in range(language.DEPTH, len(padded)):
                counts[lang].update(padded[i - size : i + 1] for size in range(language.DEPTH + 1))
    counts = {lang: {k: n for k, n in c.items() if len(k) < 3 or n >= language.LEAST_SEEN} for lang, c in counts.items()}

    def plain(lang: str, context: bytes, byte: int) -> float:
        following = {k[-1]: n for k, n in counts[lang].items() if k[:-1] == context}
        total = sum(following.values()) + len(following)
        if byte in following:
            return following[byte] / total
        shorter = plain(lang, context[1:], byte) if context else 1 / 256
        return shorter * (len(following) / total if following else 1)

    rows = [(i, len(k) - 1, int.from_bytes(k), n) for i, lang in enumerate(("de", "en")) for k, n in counts[lang].items()]
    model = language.grow_trees(["de", "en"], *(np.array(c, t) for c, t in zip(zip(*rows, strict=True), ("i8", "i8", "u8", "i8"), strict=True)))
    asked = [b"the hund", b"", b"xyz", b"that hut over there" * 9]
    expected = [[-sum(math.log2(plain(lang, (b" " * language.DEPTH + t)[i : i + language.DEPTH], b)) for i, b in enumerate(t)) for lang in ("de", "en")] for t in asked]
    assert np.allclose(model.code_lengths(asked), expected, rtol=1e-5)
    monkeypatch.setattr(language, "STRETCH", 7)
    assert np.allclose(model.code_lengths(asked), expected, rtol=1e-5)


def test_held_out_texts_get_their_language(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = language.run_predict_languages(spark, sf001).where("held_out").join(docs.where("lang IS NOT NULL"), "doc_id").collect()
    assert len(found) > 100 and sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found)


def test_pseudonyms_keep_formats_and_links(spark):
    # Test numbers from public documentation and made-up names.
    texts = ["jo.7@example.com paid with 4111 1111 1111 1111", "card 4111111111111111, not 4111111111111112", "born 1980-12-25 at 10.0.0.1", None, "", "DE89370400440532013000"]
    docs = table(spark, texts).selectExpr("*", "'x' AS n_replaced")
    new = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, "key").collect()}
    card = new[1].text.split()[1].rstrip(",")
    assert card != "4111111111111111" and card == new[0].text.split("with ")[1].replace(" ", "")
    assert new[1].text.endswith("not 4111111111111112")
    assert "jo.7" not in new[0].text and new[0].text.split()[0].endswith("@example.com")
    assert "1980-12-25" not in new[2].text and "10.0.0.1" not in new[2].text
    assert (new[3].text, new[4].text, new[3].n_replaced) == (None, "", 0)
    assert [new[i].n_replaced for i in (0, 1, 2, 5)] == [2, 1, 2, 1]
    addresses = spark.range(300).selectExpr("id AS doc_id", "concat('10.0.', id % 2, '.', id div 2) AS text")
    assert pseudonyms.pseudonymise(addresses, "key").select("text").distinct().count() == 300


def test_benchmark_windows_are_found(spark):
    docs = table(spark, [prose(100, 20) + " " + prose(2000, 30), prose(0, 300), None, "", "Two words", prose(2000, 12)]).selectExpr("*", "1 AS items")
    items = table(spark, [prose(2000, 30), "two WORDS!", None, ""], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.match_benchmark(docs, items).collect()}
    assert [(found[i].n_words, found[i].n_hit, found[i].items) for i in range(6)] == [(50, 30, [0]), (300, 0, []), (0, 0, []), (0, 0, []), (2, 2, [1]), (12, 0, [])]
    assert found[0].matches == [(0, 0, 20, 30)]
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()} == {1, 2, 3, 5}
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == 6


def plain_hits(text: str | None, items: dict[int, str], window: int = 13) -> tuple[int, list[int]]:
    """Hit words and items of a text, by trying every window at every place."""
    words, hit, found = decontamination.words_of(text), set(), set()
    for item_id, item in items.items():
        own = decontamination.words_of(item)
        size = min(window, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in windows:
                hit.update(range(at, at + size))
                found.add(item_id)
    return len(hit), sorted(found)


@pytest.mark.parametrize("part_words", [30, 10**6])
def test_benchmark_matches_equal_a_plain_search(spark, monkeypatch, part_words):
    monkeypatch.setattr(decontamination, "PART_WORDS", part_words)
    items = {1: prose(0, 40), 2: prose(20, 40), 3: "very " * 60, 4: "Two words", 5: prose(0, 40), 6: f"{prose(300, 13)} {prose(10, 13)}"}
    texts = [prose(5, 50), f"{prose(500, 9)} {prose(12, 14)} two words", "very " * 3000, "very " * 12, None, "", prose(295, 30), f"{prose(0, 13)}, {prose(0, 13)}"]
    found = decontamination.match_benchmark(table(spark, texts), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {r.doc_id: (r.n_hit, r["items"]) for r in found.collect()} == {i: plain_hits(t, items) for i, t in enumerate(texts)}


def test_repeated_lines_stay_once(spark):
    line = "This line of the page footer is the same on every single page of the site"
    texts = [f"{prose(0, 9)}\n{line}", f"{prose(50, 9)}\n{line.replace('single ', 'singl ')}\nshort", line.upper(), None, "", "short"]
    left = {r.doc_id: r for r in line_dedup.drop_repeated_lines(table(spark, texts).selectExpr("*", "'x' AS n_lines")).collect()}
    assert [left[i].text for i in range(6)] == [texts[0], f"{prose(50, 9)}\nshort", "", None, "", ""]
    assert line_dedup.drop_repeated_lines(table(spark, texts).limit(0)).count() == 0


def test_short_lines_stay_once_and_blank_ones_always(spark):
    texts = ["Home\n\nOK\n你好\n \t", "home \n\nok\nNo\n \t\r", "你好\n\nHomes and gardens\nno"]
    left = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert left == {0: (texts[0], 0), 1: ("\nNo\n \t\r", 2), 2: ("\nHomes and gardens", 2)}


def test_nearly_all_similar_lines_are_found_and_no_others(spark):
    def alike(a, b):
        return 100 * len(a & b) >= 80 * len(a | b)

    lines = [prose(7 * i % 3900, 3 + i % 40) for i in range(1200)]
    # Each line again with more and more words at its end, from nearly equal ones to those just too different.
    pairs = [(line, f"{line} {'0123456789' * 20}"[: len(line) + 1 + i * len(line) // 3600]) for i, line in enumerate(lines)]
    found = line_dedup.similar_lines(spark.createDataFrame([(2 * i + j, line) for i, pair in enumerate(pairs) for j, line in enumerate(pair)], "node long, line string"))
    component = {r.node: r.component for r in found.collect()}
    shingles = [{line[i : i + 5] for i in range(len(line) - 4)} for pair in pairs for line in pair]
    expected = [i for i in range(0, len(shingles), 2) if alike(shingles[i], shingles[i + 1])]
    together = [i for i in expected if i in component and component[i] == component.get(i + 1)]
    assert 600 < len(expected) < 1200 and len(together) >= 0.99 * len(expected)

    members = {}
    for node, name in component.items():
        members.setdefault(name, []).append(node)
    assert all(any(alike(shingles[node], shingles[other]) for other in members[name] if other != node) for node, name in component.items())


def test_similar_lines_of_one_large_group_all_meet(spark, monkeypatch):
    def one_band(lines):
        return [(np.ones(1, "u8"), len(line)) for line in lines]

    monkeypatch.setattr(line_dedup, "band_keys", one_band)
    texts = [f"your parcel with {prose(6 * (i % 400), 6)} is on its way{'.' * (i // 400)}" for i in range(800)]
    left = {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()}
    assert left == {i: i // 400 for i in range(800)}


@pytest.mark.parametrize("most_others", [2, 0])
def test_lines_left_over_in_a_large_group_meet_all_others(spark, monkeypatch, most_others):
    # Of 22 lines, 20 are known to be connected; one more is similar to the last of these, and one to none.
    monkeypatch.setattr(similar_sets, "CHUNK_MEMBERS", 8)
    monkeypatch.setattr(similar_sets, "MOST_OTHERS", most_others)
    by_rarest, called = similar_sets.links_by_rarest, []
    monkeypatch.setattr(similar_sets, "links_by_rarest", lambda *args, **options: called.append(1) or by_rarest(*args, **options))
    lines = [*(prose(3 * i, 30) for i in range(20)), prose(57, 29), prose(900, 30)]
    sets = spark.createDataFrame(list(enumerate(lines)), "node long, tokens string")
    keyed = spark.range(22).selectExpr("id AS node", "7L AS group")
    parts = spark.range(20).selectExpr("id AS node", "0L AS component")
    links = similar_sets.links_across_chunks(keyed, sets, parts, 80, line_dedup.packed_shingles).collect()
    assert {20} == {node for r in links for node in r if node >= 20}
    assert len(called) == (most_others == 0)


def test_similar_texts_and_lines_join_without_the_driver(spark, no_broadcasts):
    # Invented texts that share a line, and two that differ in their last word.
    texts = [f"{prose(0, 9)}\n{prose(50, 9)}", f"{prose(50, 9)}\n{prose(100, 9)}", prose(200, 90), prose(200, 89)]
    assert {r.doc_id: r.n_dropped for r in line_dedup.drop_repeated_lines(table(spark, texts)).collect()} == {0: 0, 1: 1, 2: 0, 3: 1}
    assert {r.doc_id: r.component_id for r in ngram_join.similar_documents(table(spark, texts)).collect()} == {0: 0, 1: 1, 2: 2, 3: 2}


def test_groups_within_one_component_are_not_compared_again(spark):
    lines = [prose(0, 20), prose(0, 19), prose(500, 20), prose(500, 19)]
    sets = spark.createDataFrame(list(enumerate(lines)), "node long, tokens string")
    keyed = spark.createDataFrame([(0, 0, 7), (1, 0, 7), (2, 2, 8), (3, 3, 8)], "node long, component long, group long")
    links = similar_sets.links_in_groups(keyed, sets, 80, line_dedup.packed_shingles, screened=True)
    assert [sorted(r) for r in links.collect()] == [[2, 3]]


def test_lines_that_share_a_group_by_chance_are_not_sent_for_comparison(spark):
    # Two similar lines meet in three groups, each time with other lines that have nothing in common.
    lines = [prose(0, 20), prose(0, 19), *(prose(100 * i, 20) for i in range(1, 7))]
    members = [(group, 0, 0, node) for group in range(3) for node in (0, 1, 2 + 2 * group, 3 + 2 * group)]
    nodes = spark.createDataFrame([(i, i, line) for i, line in enumerate(lines)], "node long, component long, tokens string")
    left = similar_sets.near_signatures(spark.createDataFrame(members, "group long, low int, high int, node long"), nodes, line_dedup.packed_shingles)
    assert sorted(r.node for r in left.collect()) == [0, 1]


def test_repeated_passages_stay_once(spark):
    passage = prose(1000, 60)
    texts = [f"{prose(0, 80)} {passage}", f"{prose(200, 30)} {passage} {prose(300, 40)}", prose(500, 200), None, "", f"{prose(700, 30)} {prose(1000, 45)}", prose(500, 200)]
    found = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(table(spark, texts)).collect()}
    assert [found[i].n_repeated for i in range(7)] == [60, 60, 200, 0, 0, 0, 200]
    assert found[1].passages == [(30, 60)]
    assert found[0].text == texts[0] and found[1].text == f"{prose(200, 30)} {prose(300, 40)}" and found[6].text == ""


def test_passages_that_begin_alike_in_many_documents(spark):
    notice = prose(1000, 45)
    texts = [f"{prose(7 * i, 30)} {notice} {prose(1100 + 10 * (i % 100), 10)} {prose(2200 + 6 * i, 20)}" for i in range(300)]
    found = {r.doc_id: r for r in repeated_passages.drop_repeated_passages(table(spark, texts)).collect()}
    assert {i: found[i].passages for i in found} == {i: [(30, 55)] for i in range(300)}
    assert [found[i].text == texts[i] for i in range(300)] == [True] * 100 + [False] * 200
    assert all(found[i].text == f"{prose(7 * i, 30)} {prose(2200 + 6 * i, 20)}" for i in range(100, 300))


def shingles(text):
    words = (text or "").split()
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_similar_documents_match_brute_force(spark):
    base = prose(0, 120).split()
    texts = [" ".join(base[: 60 + i % 40] + [f"x{i}"] + base[61 + i % 40 :]) for i in range(40)]
    texts += ["one two", "one two", None, None, "", " ", prose(3000, 50), prose(3000, 57), prose(3000, 70), texts[0]]
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(len(texts)):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(table(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), component[i]) for i in range(len(texts))}


def test_forms_of_common_shingles_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "COMMON", 5)
    texts = [f"{prose(0, 60)} {prose(100 + 9 * (i % 30), 6 + i % 5)} {prose(60, 20)} {prose(1000 + i, 1 + i % 3)}" for i in range(90)]
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    links = [(a, b) for a in range(90) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            component[a] = component[b] = min(component[a], component[b])
    assert 2 < len(set(component)) < 80
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(table(spark, texts)).collect()}
    assert found == dict(enumerate(component))


def test_quality_of_lines(spark):
    good = [f"The {WORDS[i]} of {WORDS[i + 1]} is here.\nIt was {WORDS[i + 2]} and good." for i in range(60)]
    bad = [f"{WORDS[i].upper()}!! {WORDS[i].upper()}!! $$$\n||| {WORDS[i]} ||| ###" for i in range(60)]
    field = quality.fit_line_field(good[:40] + bad[:40], [1] * 40 + [0] * 40)
    scored = quality.score_quality(table(spark, good[40:] + bad[40:] + [None, ""]).selectExpr("*", "1 AS score"), field).orderBy("doc_id").collect()
    assert [r.predicted for r in scored[:40]] == [1] * 20 + [0] * 20
    assert scored[40].score == scored[41].score and 0 <= scored[40].score <= 1


@pytest.mark.parametrize("labels", [[], [1, 1]])
def test_quality_without_contrast_is_constant(labels):
    scores = quality.fit_line_field(["a b", "c"][: len(labels)], labels).scores(["x\ny", None, "z" * 100])
    assert scores == pytest.approx([(sum(labels) + 1) / (len(labels) + 2)] * 3)


def test_checksum_of_a_sequence_is_native(spark):
    row = packing.pack_documents(table(spark, ["hello"]), packing.default_tokenizer()).selectExpr("ids", "crc32(ids) AS c").first()
    assert row.c == zlib.crc32(bytes(row.ids))
