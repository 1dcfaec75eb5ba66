"""Corpus operators on small rows made up for the tests, against plain-Python versions."""

import os
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from contrail.llm import byte_pairs, main_text, queries
from contrail.llm.components import connected_components
from contrail.llm.decontamination import find_contamination
from contrail.llm.labelled_pages import LABELLED_PAGES
from contrail.llm.line_dedup import remove_repeated_lines
from contrail.llm.ngram_join import _Block, _part_links, join_similar, part_signatures, shingle_set
from contrail.llm.quality_classifier import fit_quality_model, score_documents
from contrail.llm.quality_rules import apply_quality_rules
from contrail.llm.rare_shingles import Common, _rare_holdings, _shared_links, ordered_shingles
from contrail.llm.sharding import shard_documents
from contrail.llm.suffix_dedup import remove_repeated_bytes
from contrail.llm.warc import archive_pages

SENTENCES = [" ".join(f"w{(i * 37 + k * k) % 101}x{i}" for k in range(30)) for i in range(12)]
LONG = " ".join(SENTENCES)
#: Nulls, empty and repeated rows, a word of 100,000 letters, and texts that differ in one word.
ROWS = [(1, LONG), (2, LONG), (3, LONG.replace("w5x3", "changed")), (4, None), (5, ""), (6, "one"), (7, "one"), (8, "one two"),
        (9, "x" * 100_000), (None, LONG), (10, SENTENCES[0] + " ÄÖ É " + SENTENCES[1]), (10, SENTENCES[0] + " ÄÖ É " + SENTENCES[1]),
        (11, "\n".join(SENTENCES[:5])), (12, "top\n" + "\n\n".join(SENTENCES[1:5]) + "\nend"), (13, "a\na\na\na\na")]


@pytest.fixture(scope="module")
def documents(spark):
    """Two more columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", 0, "x") for i, t in ROWS],
                                 "doc_id long, text string, lang string, source string, size int, document string").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_contamination_matches_brute_force(spark, documents, empty):
    items = [(1, SENTENCES[0]), (2, SENTENCES[0]), (3, "One!"), (4, None), (5, "two words"), (6, " ".join(SENTENCES[3].split()[5:25])), (None, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = Counter()
    for i, text in ROWS:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            sought = words(passage) if item else []
            size = min(13, len(sought))
            wanted = {tuple(sought[s:s + size]) for s in range(len(sought) - size + 1)} if size else set()
            for s in range(len(own) - size + 1):
                if tuple(own[s:s + size]) in wanted:
                    hit.update(range(s, s + size))
                    found.add(str(item))
        expected[i, len(own), len(hit), tuple(sorted(found))] += 1
    got = find_contamination(documents, benchmark).select("document.doc_id", "n_words", "n_hit", "item_ids").collect()
    assert Counter((a, b, c, tuple(d)) for a, b, c, d in got) == expected
    assert find_contamination(empty, benchmark).count() == 0
    assert {row.n_hit for row in find_contamination(documents, benchmark.limit(0)).collect()} == {0}


@pytest.mark.parametrize("percent, rare_first", [(90, False), (90, True), (40, True)])
def test_similar_groups_match_brute_force(documents, empty, percent, rare_first):
    sets = []
    for i, text in ROWS:
        own = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        sets.append((i, frozenset(zip(own, own[1:], own[2:])) if len(own) > 2 else frozenset([tuple(own)] if own else [])))
    expected = Counter()
    for i, own in sets:
        group, grown = {own}, True
        while grown and own:
            more = {b for _, b in sets for a in group if 100 * len(a & b) >= percent * len(a | b)} | group
            grown, group = more != group, more
        ids = [j for j, other in sets if own and other in group and j is not None]
        expected[i, len(own), min(ids, default=i)] += 1
    assert Counter(map(tuple, join_similar(documents, percent, rare_first=rare_first).collect())) == expected
    assert join_similar(empty, percent, rare_first=rare_first).count() == 0


def test_similar_groups_when_clusters_are_divided(spark, monkeypatch):
    monkeypatch.setattr("contrail.llm.ngram_join.BLOCK_SHINGLES", 800)
    base = LONG.split()
    chain = [" ".join(base[:7 * i] + [f"new{k}" for k in range(7 * i)] + base[14 * i:]) for i in range(12)]
    rows = spark.createDataFrame(list(enumerate(chain)), "doc_id long, text string")
    whole = sorted(map(tuple, join_similar(rows).collect()))
    monkeypatch.setattr("contrail.llm.ngram_join.BLOCK_SHINGLES", 10 ** 9)
    assert whole == sorted(map(tuple, join_similar(rows).collect()))


def test_absent_shingles_do_not_add_to_the_overlap(spark, monkeypatch):
    sets = [np.array(own, np.uint64) for own in ([10, 20, 30], [5, 8, 10, 20, 30])]
    assert list(_Block(sets[:1]).partners(sets[1], 90)) == [] and list(_Block(sets[:1]).partners(sets[1], 60)) == [0]
    monkeypatch.setattr("contrail.llm.ngram_join.BLOCK_SHINGLES", 3000)
    base = [f"b{k}" for k in range(600)]
    # Each text has eight changed words of its own, so any two are about 0.85 alike.
    texts = [" ".join(f"c{i}x{k}" if k % 75 == i else word for k, word in enumerate(base)) for i in range(0, 48, 4)]
    own = [set(shingle_set(text, 3).tolist()) for text in texts]
    alike = [len(a & b) / len(a | b) for i, a in enumerate(own) for b in own[:i]]
    assert 0.85 < min(alike) and max(alike) < 0.9
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(row.component_id == row.doc_id for row in join_similar(rows).collect())


def test_corpus_keeps_one_of_near_copies(spark):
    """Six changed words of 300 leave 0.82 of the five-word shingles, but less than 0.9 of the three-word ones."""
    base = [f"b{k}" for k in range(300)]
    near = [f"c{k}" if k % 50 == 25 else word for k, word in enumerate(base)]
    far = [f"d{k}" if k % 20 == 10 else word for k, word in enumerate(base)]
    rows = [(1, " ".join(base), "en"), (2, " ".join(near), "en"), (3, " ".join(far), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(map(tuple, corpus_pipeline.keep_one_of_similar(spark, docs, "").collect())) == [rows[0], rows[2]]
    assert all(row.component_id == row.doc_id for row in join_similar(docs).collect())


def test_corpus_keeps_one_row_of_repeated_documents(spark):
    rows = [(3, LONG), (3, LONG), (5, LONG), (None, LONG), (3, SENTENCES[0]), (None, SENTENCES[1]), (None, SENTENCES[1]),
            (None, SENTENCES[1] + " "), (7, None), (7, None), (8, None), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = Counter((row.doc_id, (row.text or "").strip() or row.text) for row in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect())
    assert got == Counter([(3, LONG), (3, SENTENCES[0]), (None, SENTENCES[1]), (7, None), (8, None), (None, None), (9, "")])


def test_a_part_of_many_sets_is_not_gathered_in_one_task(spark):
    rows = [(i, [7, 100 + i // 2], 2 if i > 1 else 1) for i in range(1, 40)] + [(50, [8], 1), (51, [], 1), (52, [7, 9], 2)]
    sets = spark.createDataFrame(rows, "node long, parts array<long>, certain int")
    links = _part_links(sets)
    assert {(row.a, row.b) for row in links.collect()} == {(i, 1) for i in range(2, 40)} | {(i + 1, i) for i in range(2, 39, 2)}
    assert "Window" not in links._jdf.queryExecution().toString()


def test_linked_sets_share_as_many_parts_as_is_certain():
    random = np.random.default_rng(5)
    for percent in (80, 90):
        for size in (12, 40, 150, 437, 439, 900, 2500):
            own = np.unique(random.integers(0, 1 << 63, size).astype(np.uint64))
            changed = size * (100 - percent) // (100 + percent)
            for other in (own[size - size * percent // 100:], own[:-(-size * percent // 100)],
                          np.union1d(own[changed:], random.integers(0, 1 << 63, changed).astype(np.uint64))):
                if len(other) < size or changed:
                    alike = len(np.intersect1d(own, other)) / len(np.union1d(own, other))
                    (a, least_a), (b, least_b) = part_signatures(own, percent), part_signatures(other, percent)
                    assert 100 * alike < percent or len(np.intersect1d(a, b)) >= max(least_a, least_b)


def test_a_shingle_of_many_sets_is_not_gathered_in_one_task(spark):
    held = spark.createDataFrame([(i, s) for i in range(1, 40) for s in (7, 100 + i // 2)] + [(50, 8), (52, 7)], "set_id long, shingle long")
    links = _shared_links(held)
    assert {(row.a, row.b) for row in links.collect()} == {(i, 1) for i in [*range(2, 40), 52]} | {(i + 1, i) for i in range(2, 39, 2)}
    assert "Window" not in links._jdf.queryExecution().toString()


@pytest.mark.parametrize("known", [0, 40, 400])
def test_linked_sets_share_a_rare_shingle(spark, known):
    """Sets at the edge of each threshold, without and with shingles known to be common."""
    random = np.random.default_rng(5)
    pool = np.unique(random.integers(0, 1 << 63, 400).astype(np.uint64))
    common = Common(pool[:known], random.permutation(known))
    for percent in (50, 80, 90):
        sets, linked = [], []
        for size in (1, 5, 12, 40, 150, 439):
            own = np.unique(np.concatenate([random.choice(pool, min(size, 300) // 2, replace=False), random.integers(0, 1 << 63, size).astype(np.uint64)]))
            changed = len(own) * (100 - percent) // (100 + percent)
            for other in (own[len(own) - -(-len(own) * percent // 100):], np.union1d(own[changed:], random.integers(0, 1 << 63, changed).astype(np.uint64))):
                if 100 * len(np.intersect1d(own, other)) >= percent * len(np.union1d(own, other)) and len(np.setxor1d(own, other)):
                    linked.append((len(sets), len(sets) + 1))
                    sets += [own, other]
        rows = []
        for number, own in enumerate(sets):
            rare, frequent, spare = ordered_shingles(own, percent, common)
            assert known or not len(frequent)
            rows += [(int(s), number, spare, 0) for s in rare.view(np.int64)] + [(int(s), number, spare, 1 + number % 7) for s in frequent.view(np.int64)]
        held = {number: set() for number in range(len(sets))}
        for row in _rare_holdings(spark.createDataFrame(rows, "shingle long, set_id long, spare int, spread int")).collect():
            held[row.set_id].add(row.shingle)
        assert linked and all(held[a] & held[b] for a, b in linked)


def test_components(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20, 1, -1)] + [(30, 31), (5, 5), (31, 30)], "a long, b long")
    assert dict(connected_components(links).collect()) == {**{i: 2 for i in range(2, 22)}, 30: 30, 31: 30}
    assert connected_components(links.limit(0)).count() == 0


def test_shards_are_whole_and_even(spark, documents, empty):
    rows = shard_documents(documents, shards=3).collect()
    assert Counter(row.document.doc_id for row in rows) == Counter(i for i, _ in ROWS)
    many = spark.range(3000).selectExpr("id doc_id", "repeat('é', int(id % 50)) text")
    for parts in (10 ** 6, 40):
        shards = defaultdict(list)
        for row in shard_documents(many, shards=7, rows_per_task=parts).collect():
            assert row["size"] == 2 * (row.document.doc_id % 50) + 1
            shards[row.shard].append(row)
        sizes = [sum(row["size"] for row in own) for own in shards.values()]
        assert len(sizes) == 7 and max(sizes) - min(sizes) <= 210
        assert all(sorted(row.slot for row in own) == list(range(len(own))) for own in shards.values())
    assert shard_documents(empty).count() == 0


def test_line_windows_match_brute_force(documents, empty):
    seen, left = set(), {}
    for i, text in sorted(set(ROWS), key=lambda row: (row[0] is not None, row[0] or 0)):
        lines = (text or "").split("\n")
        shown = [(at, line) for at, line in enumerate(lines) if line.strip()]
        gone = set()
        for first in range(len(shown) - 2):
            window = tuple(line for _, line in shown[first:first + 3])
            if window in seen:
                gone.update(range(shown[first][0], shown[first + 2][0] + 1))
            seen.add(window)
        left[i, text] = text if not gone else "\n".join(line for at, line in enumerate(lines) if at not in gone)
    got = remove_repeated_lines(documents).select("document.doc_id", "text").collect()
    assert Counter(map(tuple, got)) == Counter((i, left[i, text]) for i, text in ROWS)
    assert left[12, ROWS[13][1]] == "top\nend" and left[13, ROWS[14][1]] == "a"
    assert remove_repeated_lines(empty).count() == 0


def bytes_left(rows, length=100):
    """Removed bytes, stretches and what is left of each distinct row, by looking up every string."""
    seen, left = set(), {}
    for i, text in sorted(set(rows), key=lambda row: (row[0] is not None, row[0] or 0)):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for start in range(len(raw) - length + 1):
            string = raw[start:start + length]
            if string in seen:
                gone[start:start + length] = b"x" * length
            seen.add(string)
        left[i, text] = (gone.count(b"x"), len(re.findall(b"x+", gone)), bytes(b for b, g in zip(raw, gone) if not g))
    return left


def test_repeated_bytes_match_brute_force(spark, documents, empty):
    extra = [(20 + i, LONG[7 * i:7 * i + 99 + i % 3] + f"<{i}>" + LONG[900 - 11 * i:1100 - 11 * i] + "é" * (i * 13)) for i in range(40)]
    extra += [(70, "ab" * 90 + "c" + "ab" * 90), (71, " " * 400), (72, LONG[:100]), (73, LONG[:99])]
    table = documents.select("doc_id", "text", "size", "document").union(
        spark.createDataFrame([(i, t, 0, "x") for i, t in extra], "doc_id long, text string, size int, document string"))
    left = bytes_left(ROWS + extra)
    expected = Counter((i, *left[i, text]) for i, text in ROWS + extra)
    for parts in (1, 7):
        got = remove_repeated_bytes(table.repartition(parts)).select("document.doc_id", "n_removed", "n_spans", "kept").collect()
        assert Counter((i, n, spans, bytes(kept)) for i, n, spans, kept in got) == expected
    assert remove_repeated_bytes(empty).count() == 0


def counted(text):
    """The counts of the quality rules, from their definitions."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_quality_counts_match_brute_force(spark):
    texts = [None, "", " \t\n", "one", "a b c d e a b c d e", "a b c d e f a b c d e x b c d e f", "é é é é é é é", "x\nx\n\n \n \nx \nx",
             "# * $%& |<>\n#", "a\x0bb\x0cc\rd e", SENTENCES[0] * 3, "\n".join(SENTENCES * 2), "a " * 300]
    names = ["group", "_group", "text_hash", "n_words", "centre", "factor", "scale", "nearness", "word_length", "document"]
    rows = [(i, text, "en", "s", *names) for i, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{name} string" for name in names))
    for row in apply_quality_rules(table).collect():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counted(row.document.text), row.document.text
        assert [row.document[name] for name in names] == names


def test_quality_rules_reject_the_odd_one(spark, documents, empty):
    rows = [(i, " ".join(SENTENCES[(i + k) % 12] for k in range(3)), "en", "s") for i in range(60)]
    rows += [(100, rows[0][1].replace(" ", "%%% "), "en", "s"), (101, "same words again here now " * 20, "en", "s"), (102, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {row.document.doc_id: row for row in apply_quality_rules(table).collect()}
    assert [i for i, row in sorted(got.items()) if not row.kept] == [100, 101, 102]
    assert not got[100].base_failed and got[101].n_repeat_words == 100 and got[102].n_words == 0
    assert apply_quality_rules(documents).count() == len(ROWS) and apply_quality_rules(empty).count() == 0


def test_quality_scores_separate_held_out_documents(spark, documents, empty):
    good = [(i, " ".join(SENTENCES[(i + k) % 12] for k in range(3)), 1) for i in range(80)]
    bad = [(100 + i, text.replace(" ", "!!! ").upper(), 0) for i, text, _ in good[:40]]
    table = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    model = fit_quality_model(table, table.where("doc_id % 3 > 0"))
    scores = {row.document.doc_id: row.score for row in score_documents(table, model).collect()}
    assert all((scores[i] >= 0.7) == bool(label) for i, _, label in good + bad)
    assert all(0 <= row.score <= 1 for row in score_documents(documents, model).collect())
    assert {row.score for row in score_documents(documents, fit_quality_model(empty, table)).collect()} == {1.0}


def test_token_ids_equal_those_of_whole_texts(documents):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)
    encoding, _ = byte_pairs._load(vocabulary)
    for row in byte_pairs.encode_documents(documents.where("length(text) < 50000 or text is null"), vocabulary).collect():
        text = row.document.text or ""
        assert bytes(row.decoded) == text.encode()
        assert bytes(row.ids) == b"".join(i.to_bytes(4, "little") for i in encoding.encode_ordinary(text))
    odd = ("it's  \n\n 12 ab\t " * 9 + "z" * 60 + "  é!? ") * 3
    for chunk, overlap in ((20, 8), (50, 50), (7, 3)):
        parts = byte_pairs.pieces(odd, chunk, overlap)
        assert "".join(parts) == odd and len(parts) > 3
        assert [i for part in parts for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(odd)


def test_very_long_white_space(monkeypatch):
    encoding, tokens = byte_pairs._load(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY))
    long = "a" + " " * 1_200_000 + "b"
    assert b"".join(tokens[byte_pairs.encode_text(encoding, long)].tolist()) == long.encode()
    monkeypatch.setattr(byte_pairs, "_LONG_SPACE", byte_pairs.regex.compile(r"\s{3,}"))
    for text in ("a    b", "a \n\n\n.b\t\t\t", "    ", "   a\xa0\xa0\xa0é   \n1", "x   y    z", "a   \n"):
        assert list(byte_pairs.encode_text(encoding, text)) == encoding.encode_ordinary(text)


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 200
    rows = [(1, "u", big), (2, None, big), (3, "http://a\r\nb", "small"), (4, "u", "small"), (5, "u", None), (6, "u", "\r\n\r\n" * 900), (None, "u", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    got = archive_pages(pages).collect()
    assert Counter((row.id, row.record_type, row.refers_to, row.payload_bytes) for row in got) == Counter([
        ("1", "revisit", "2", 1800), ("2", "response", None, 1800), (None, "revisit", "2", 1800), ("3", "response", None, 5),
        ("4", "response", None, 5), ("5", "response", None, 0), ("6", "response", None, 3600)])
    assert {row.id: bytes(row.payload) for row in got if row.payload is not None}["6"] == rows[5][2].encode()
    assert archive_pages(pages.limit(0)).count() == 0


def test_main_text_of_unseen_layout(spark):
    model = main_text.fit_block_model(LABELLED_PAGES)
    page = ("<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav><article><h1>A&amp;B</h1>"
            "<p>It is <b>bo</b>ld&nbsp;and   long enough to be read by everyone who comes here.<p>Second one.</article>"
            "<section class=comments><p>I liked it a lot, thank you for writing all of this down!</p></section><footer>&copy; me</footer></body></html>")
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<<>< a & b"), (5, "<script>never closed")], "page_id long, html string")
    got = {row.document.page_id: row.text for row in main_text.extract_main_text(pages, model).collect()}
    assert got[1] == "A&B It is bold and long enough to be read by everyone who comes here. Second one."
    assert got[2] == got[3] == got[5] == ""


@pytest.mark.parametrize("markup, text", [
    ("a<svg viewBox='0 0 1 1'/>b", "ab"), ("a<svg><text>x</text></svg>b", "ab"), ("<svg-icon name=x></svg-icon>after", "after"),
    ("<p data-x=don't>it's</p>", "it's"), ("<p title='a > b'>c</p>", "c"), ("<p title=\"it's\">c</p>", "c"), ("<p 'a>b'</p>", "b'"),
    ("<script>if (a</b) '</p>'</script >c", "c"), ("1 < 2 > 0", "1 < 2 > 0"), ("a<!-- > -->b<!doctype x>", "ab"), ("a<selection>b</selection>", "a b")])
def test_markup_is_told_from_text(markup, text):
    assert " ".join(block.text for block in main_text.text_blocks(markup)) == text


@pytest.mark.parametrize("piece", ["<a href=\"", "<a title='", "<!", "<p a=", "<", "</", "<svg ", "<!--", "=\"'"])
def test_long_unclosed_markup_is_read_once(piece):
    started = time.process_time()
    main_text.text_blocks("<p>before</p>" + piece * (1_000_000 // len(piece)))
    assert time.process_time() - started < 10


def test_main_text_without_names_or_paragraphs():
    story = ["How the bridge was built", "It took nine years and three hundred people to finish the bridge over the bay.",
             "Nobody knew then how long it would stand.", "Today, more than ten thousand cars cross it every morning, as planned."]
    page = "<div><a>Start</a></div><div><a>World</a></div>" + "".join(f"<div>{line}</div>" for line in story) + "<div><a>Imprint</a></div>"
    blocks, model = main_text.text_blocks(page), main_text.fit_block_model(LABELLED_PAGES)
    chosen = model.choose([model.evidence(block, {}) for block in blocks])
    assert [block.text for block, keep in zip(blocks, chosen) if keep] == story
