"""Near-duplicates, line removal, benchmark passages and licences against brute force."""

import random

import pytest

from tickvault.llm import components, contamination, licences, lines, simhash
from tickvault.llm.licence_texts import FILES, LICENCES

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", None if t is None else len(t)) for i, t in rows], DOCUMENTS)


def groups(nodes, linked):
    """Least member of each node's component, by repeated relabelling."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_close_links_connect_what_brute_force_connects(spark):
    rng = random.Random(5)
    prints = set()
    for _ in range(40):
        at = rng.getrandbits(64)
        for _ in range(6):
            prints.add(at)
            for _ in range(rng.randint(1, 4)):
                at ^= 1 << rng.randrange(64)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    found = simhash.close_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    assert {(min(a, b), max(a, b)) for a, b in found} <= set(close)
    assert groups(signed, found) == groups(signed, close)
    with pytest.raises(ValueError):
        simhash.close_links(spark.createDataFrame([(1,)], "fingerprint long"), 4)


def test_components_of_chains_stars_and_nothing(spark):
    linked = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (300, 200)]
    found = dict(components.connected_components(spark.createDataFrame(linked, "a long, b long")).collect())
    nodes = {n for a, b in linked if a != b for n in (a, b)}
    assert found == groups(nodes, [x for x in linked if x[0] != x[1]])
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_near_duplicates_of_odd_rows(spark):
    rows = [(3, "One two three four"), (1, "one TWO three\n four"), (9, None), (8, ""), (7, " \t"), (None, "one two three four"), (5, "other"), (5, "other")]
    found = [(r.doc_id, r.component_id, r.fingerprint) for r in simhash.near_duplicates(documents(spark, rows)).collect()]
    assert sorted(f[:2] for f in found if f[0]) == [(1, 1), (3, 1), (5, 5), (5, 5), (7, 7), (8, 7), (9, 7)]
    assert [f[1] for f in found if f[0] is None] == [1]
    assert {f[2] for f in found if f[0] in (7, 8, 9)} == {"0" * 16}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def test_boilerplate_goes_and_copied_lines_stay(spark):
    rng = random.Random(3)

    def word():
        return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9))

    def prose():
        return " ".join(word() for _ in range(12))

    copied = "\n".join(prose() for _ in range(3))
    rows = [(i, f"{prose()}\nPage {i} of this very fine site\n{prose()}\n\nRead more of our stories") for i in range(12)]
    rows += [(100 + i, copied) for i in range(12)] + [(200, None), (201, ""), (201, "")]
    table = documents(spark, rows)
    found = lines.drop_recurring_lines(table)
    assert found.columns == [*table.columns, "lines_dropped"]
    texts = dict((r.doc_id, (r.text, r.lines_dropped)) for r in found.collect())
    for i, text in rows[:12]:
        own = text.split("\n")
        assert texts[i] == ("\n".join([own[0], own[2], ""]), 2)
    assert all(texts[i] == (copied, 0) for i in range(100, 112))
    assert texts[200] == (None, 0) and texts[201] == ("", 0) and found.count() == len(rows)
    assert lines.drop_recurring_lines(documents(spark, [])).count() == 0


def test_a_common_word_or_many_copies_do_not_save_boilerplate(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9)) for _ in range(n))
    footer = "Read more of our stories"
    common = " ".join(f"everyday{i}" for i in range(40))
    # Unrelated texts that draw on the same few long words, and one that is copied with small edits.
    rows = [(i, " ".join(rng.sample(common.split(), 40)) + f"\n{footer}") for i in range(60)]
    story = [prose(40) for _ in range(5)]
    for i in range(300):
        words = story[i % 5].split()
        words[rng.randrange(40)] = prose(1)
        rows.append((1000 + i, "\n".join([*story[:i % 5], " ".join(words), *story[i % 5 + 1:], footer])))
    found = {r.doc_id: r for r in lines.drop_recurring_lines(documents(spark, rows)).collect()}
    assert all(found[i].text == text.removesuffix(f"\n{footer}") for i, text in rows)


def test_every_template_of_a_leaf_is_found(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(9))
    # Twenty templates that begin alike, the last with another name in every text.
    endings = [" ".join(word() for _ in range(6)) for _ in range(20)]
    rows = []
    for i in range(160):
        ending = endings[i % 20].split()
        if i % 20 == 19:
            ending[2] = word()
        rows.append((i, " ".join(word() for _ in range(30)) + "\nMore on this " + " ".join(ending)))
    found = lines.drop_recurring_lines(documents(spark, rows)).collect()
    assert {r.doc_id: r.text for r in found} == {i: text.split("\n")[0] for i, text in rows}


def test_leaks_are_found_through_edits_and_clean_texts_left(spark):
    rng = random.Random(9)
    prose = lambda n: " ".join("".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 8))) for _ in range(n))
    items = [prose(40) for _ in range(4)]
    edited = items[1].upper().replace(" ", ",\n", 7)
    edited = edited[:60] + "X" + edited[60:120] + edited[121:]
    rows = [(1, f"{prose(50)} {items[0]} {prose(50)}"), (2, f"{prose(9)} {edited}"), (3, prose(200)), (4, None), (5, ""),
            (None, items[2]), (6, f"{prose(30_000)} {items[3]}")]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string")
    table = documents(spark, rows)
    found = {(r.doc_id, r.item_id): r for r in contamination.find_leaks(table, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 1), (None, 2), (6, 3)}
    first = found[1, 0]
    assert rows[0][1][first.begin:first.end] == items[0] and first.edits == 0
    assert {r.doc_id for r in contamination.without_leaks(table, benchmark).collect()} == {3, 4, 5}
    assert contamination.without_leaks(table, benchmark.limit(0)).count() == len(rows)


def test_repetitive_texts_hold_repetitive_items(spark):
    benchmark = spark.createDataFrame([(i, "0" * 200) for i in range(10)] + [(10, "01 " * 60)], "item_id long, text string")
    table = documents(spark, [(1, "0" * 40_000), (2, "0 1" * 9_000), (3, "1" * 9_000), (4, "words " + "0" * 150)])
    found = {(r.doc_id, r.item_id) for r in contamination.find_leaks(table, benchmark).collect()}
    assert found == {(doc, item) for doc in (1, 4) for item in range(10)}


def test_no_line_of_a_document_is_shuffled_for_licences(spark):
    found = licences.find_licences(documents(spark, [(1, "a\nb")]), licences.known_licences(spark))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_licences_match_whole_texts_and_lines(spark):
    mit = LICENCES["MIT"]
    rows = [(1, "Copyright (c) 2020 A. Writer\n\n" + mit.upper().replace("\n", " ")), (2, f"{mit} More."), (3, None), (4, ""),
            (5, "Text.\n  released under the MIT Licence \nMore."), (6, mit.replace("sublicense", "sub-license").replace('"', "“"))]
    found = licences.find_licences(documents(spark, rows), licences.known_licences(spark))
    assert {(r.doc_id, r.licence, r.line) for r in found.collect()} >= {(1, "MIT", 0), (5, "MIT (notice)", 2), (6, "MIT", 0)}
    assert {r.doc_id for r in found.collect()} == {1, 5, 6}
    assert licences.find_licences(documents(spark, []), licences.known_licences(spark)).count() == 0


def test_long_licences_and_usual_notices(spark):
    whole = {file.stem: file.read_text() for file in FILES.glob("*.txt")}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "Unlicense"} <= set(whole)
    names = sorted(whole)
    rows = [(i, whole[name].upper()) for i, name in enumerate(names)]
    # The same text with other line breaks, and without its appendix.
    apache = "\n\n".join(" ".join(part.split()) for part in whole["Apache-2.0"].split("\n\n"))
    rows += [(100, apache), (101, apache.partition("APPENDIX")[0]), (102, "Code.\nSPDX-License-Identifier: AGPL-3.0"),
             (103, "Text.\nThis project is licensed under the Mozilla Public License 2.0."), (104, whole["GPL-3.0"] + " More.")]
    found = {(r.doc_id, r.licence, r.line) for r in licences.find_licences(documents(spark, rows), licences.known_licences(spark)).collect()}
    assert {x for x in found if x[2] == 0} == {*((i, name, 0) for i, name in enumerate(names)), (100, "Apache-2.0", 0), (101, "Apache-2.0", 0)}
    assert {(102, "AGPL-3.0 (notice)", 2), (103, "MPL-2.0 (notice)", 2)} <= found
