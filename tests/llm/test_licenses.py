"""Licence notices in small made-up texts."""

import re

import samples

from clinlake.llm import licenses

MIT = licenses.NOTICES[2][1]


def scan(spark, rows, **options):
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, notices string, words string"), **options)
    return {r.doc_id: r for r in found.collect()}


def labels(row) -> set[str]:
    return {n.label for n in row.notices}


def test_notices_are_found_whole_or_slightly_altered(spark):
    words = MIT.split()
    texts = {
        0: f"Some words before. {MIT}",
        1: " ".join([*words[:15], "really", *words[15:]]),  # a word put in
        2: " ".join([*words[:12], *words[13:]]),  # a word left out
        3: " ".join(words[:12]),  # too little of it
        4: "LICENSED  under the\nApache License; version 2.0!",
        5: "licensed under the new licence of the house",
        6: " ".join(words[::-1]),
        7: f"{MIT} and {MIT}",
    }
    found = scan(spark, [(i, t, "", "") for i, t in texts.items()])
    assert [labels(found[i]) for i in texts] == [{"mit"}, {"mit"}, {"mit"}, set(), {"apache-2.0"}, set(), set(), {"mit"}]
    whole = [n for n in found[0].notices if n.covered == 1.0]
    assert [(n.start, n.end) for n in whole] == [(3, 3 + len(re.findall(r"[A-Za-z]+", MIT)))]
    assert len([n for n in found[7].notices if n.covered == 1.0]) == 2


def test_phrases_and_words_equal_a_plain_search(spark):
    rows = [(i, t, "", "") for i, t, _ in samples.documents() if i is not None]
    extra = ["cc by cc-BY CC.by ccby", "General\tPublic licENSE general public license", "All rights reserved. all rights, reserved",
             "K\N{KELVIN SIGN}k É é \N{KELVIN SIGN}", "cc", "by cc", "all rights reserve", "x_cc_by_y", "\N{KELVIN SIGN}cc by"]
    rows += [(1000 + i, t, "", "") for i, t in enumerate(extra)]
    for i, row in scan(spark, rows).items():
        text = next(t for j, t, *_ in rows if i == j) or ""
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        want = {(label, at) for phrase, label in licenses.PHRASES.items() for at in range(len(words))
                if words[at:at + len(phrase.split())] == phrase.split()}
        assert row.n_words == len(words) and {(p.label, p.start) for p in row.phrases} == want and len(row.phrases) == len(want)


def test_copies_nulls_and_own_notices(spark):
    rows = [(i, "Made by the house for the house", "", "") for i in range(40)] + [(None, None, "", ""), (50, None, "", ""), (51, "", "", "")]
    found = licenses.scan_licenses(
        spark.createDataFrame(rows + rows[:3], "doc_id long, text string, notices string, words string"),
        [("house", "made by the house"), ("short", "by the")], {"the house": "place"}).collect()
    assert len(found) == 46
    assert {(len(r.notices), len(r.phrases)) for r in found if r.n_words} == {(1, 2)}
    assert all(r.n_words == 0 and r.notices == [] and r.phrases == [] for r in found if r.doc_id in (None, 50, 51))
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
