"""Licence templates against regular expressions, with texts that the tests make up."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reclift.llm.license_templates import TEXTS
from reclift.llm.licenses import LicenseAutomaton, Template, default_templates, find_licenses, joined_labels
from reclift.llm.queries import scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
TEMPLATES = [
    Template("plain", "a b", False),
    Template("optional", "a <<beginOptional>>b <<beginOptional>>c<<endOptional>> d<<endOptional>> b"),
    Template("region", 'b <<var;name="x";match=".{0,3}">> c'),
    Template("wordings", '<<var;name="x";match="a|b c">> d <<var;name="y";match=".{2,2}">>'),
]


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def pattern(markup):
    """The template as a regular expression over words that are each followed by a space."""
    out = ""
    for i, part in enumerate(re.split(r"<<(.*?)>>", markup)):
        if i % 2 == 0:
            out += "".join(re.escape(w) + " " for w in words(part))
        elif part.startswith("begin"):
            out += "(?:"
        elif part.startswith("end"):
            out += ")?"
        else:
            rule = re.search('match="(.*)"', part)[1]
            out += r"(?:\S+ )" + rule[1:] if rule[0] == "." else f"(?:{'|'.join(w + ' ' for w in rule.split('|'))})"
    return out


def brute_force(own, templates):
    """Template, first and last word of each place, the longest from every first word."""
    found = []
    for number, template in enumerate(templates):
        rule, covered = re.compile(pattern(template.markup)), -1
        for first in range(len(own)):
            ends = [last for last in range(first, len(own))
                    if rule.fullmatch("".join(w + " " for w in own[first:last + 1]))]
            if ends and ends[-1] > covered:
                covered = ends[-1]
                found.append((number, first, covered))
    return sorted(found)


def test_automaton_matches_regular_expressions():
    automaton, rng = LicenseAutomaton(TEMPLATES), np.random.default_rng(5)
    places = 0
    for _ in range(400):
        text = " ".join(rng.choice(list("aabbccdx"), rng.integers(0, 14)))
        found = sorted(automaton.find(automaton.word_ids(text.encode())))
        assert found == brute_force(text.split(), TEMPLATES), text
        places += len(found)
    assert places > 400


@pytest.mark.parametrize("markup", ["a <<beginOptional>> b", "<<endOptional>>", "<<other>> a", "a <<var;name=x>>",
                                    '<<var;name="x";match=".{1,2}">> a', "<<beginOptional>>a<<endOptional>>", ""])
def test_unusable_templates_are_refused(markup):
    with pytest.raises(ValueError):
        LicenseAutomaton([Template("odd", markup)])


def accepted(automaton, own):
    found = automaton.find(automaton.word_ids(" ".join(own).encode()))
    return {automaton.templates[template].markup for template, *_ in found}


def test_mandatory_wording_must_match_exactly():
    automaton = LicenseAutomaton(default_templates())
    for label, markup in TEXTS.items():
        text = re.sub(r"<<(begin|end)Optional>>", " ", markup)
        text = re.sub(r'<<var[^>]*match="\.[^>]*>>', " The Regents ", text)
        text = re.sub(r'<<var[^>]*match="([^"|]*)[^>]*>>', r" \1 ", text)
        own = words(text)
        assert markup in accepted(automaton, own), label
        assert markup not in accepted(automaton, [*own[:12], "not", *own[12:]]), label


def test_documents_with_odd_rows(spark):
    texts = [None, "", " \n", "Licensed under CC BY-NC 4.0.", "released UNDER the\tMIT License!", "the mit-license, MIT License",
             "émit license", "mit license" * 3, "x " * 70 + "gnu General.Public_LICENSE", "Released under the MIT License"]
    rows = [(i, t, 1, "m") for i, t in enumerate(texts)] + [(3, texts[3], 1, "m"), (None, texts[3], 1, "m")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words long, matches string")
    templates = default_templates()
    found = find_licenses(docs).withColumn("labels", joined_labels(F.col("matches"))).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    for doc, text in enumerate(texts):
        own = words(text)
        short = [t for t in templates if len(t.markup) < 300]
        assert by_id[doc].n_words == len(own)
        assert sorted((m.label, m.granted, m.first_word, m.last_word) for m in by_id[doc].matches) == sorted(
            (short[t].label, short[t].granted, a, b) for t, a, b in brute_force(own, short))
    assert by_id[3].labels == "cc-by,cc-by-nc-4.0" and by_id[None].labels == by_id[3].labels
    assert find_licenses(docs.limit(0)).count() == 0


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr("reclift.llm.licenses._AT_ONCE", 7)
    automaton = LicenseAutomaton(default_templates())
    text = "unübersetzbar mit license, apache license 2 mit license"
    assert len(automaton.word_ids(text.encode())) == len(words(text))
    assert [place[1] for place in automaton.find(automaton.word_ids(text.encode()))] == [1, 3, 6]


def test_licence_job_counts_phrases(spark, tmp_path):
    texts = {1: "MIT License. cc by; MIT license", 2: "nothing", 3: None, 4: "Released under the MIT License."}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in scan_licenses(spark, str(tmp_path)).collect()}
    assert rows == {1: (6, 3, 0, 4, "cc-by,mit", "cc-by,mit", 0.5), 2: (1, 0, None, None, "", "", 0.0),
                    3: (0, 0, None, None, "", "", 0.0), 4: (5, 1, 3, 3, "mit", "mit", 1.0)}
