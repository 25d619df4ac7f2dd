"""Quality rules, source mix, personal data and licences on small tables."""

import collections
import random
import re
import textwrap
import time

import pytest
from pyspark.sql import functions as F

from lapforge.llm import host_rules, licenses, mixing, personal_data

# Texts made up for these tests.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one two three four five six seven eight nine ten eleven",
    "a b c d e a b c d e f",
    "same same same same same same same same same same same",
    "a line here\na line here\n\n \nother | line # 1 $",
    "é ü ñ 日本 " * 400,
]


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
    )


def corpus(spark, texts, **columns):
    rows = [(i, t, f"s{i % 2}" if i else None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return df.withColumns({k: F.lit(v) for k, v in columns.items()})


def test_measures_equal_brute_force(spark):
    found = host_rules.with_measures(corpus(spark, TEXTS, n_words="clash")).collect()
    assert [tuple(r[m] for m in host_rules.MEASURES) for r in sorted(found)] == [brute(t) for t in TEXTS]


def test_hosts_with_mostly_failing_texts_lose_all(spark):
    good = " ".join(f"w{i}" for i in range(30))
    rows = [(i, "bad" if i % 10 else good, "junk") for i in range(200)] + [(i, good, "fine") for i in range(200, 500)]
    measured = host_rules.with_measures(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    judged = host_rules.judge(measured, host_rules.host_verdicts(measured))
    kept = {r["source"]: r["n"] for r in judged.where("kept").groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert kept == {"fine": 300}


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "abc"[i % 3] if i % 7 else None, 5 + i % 11) for i in range(400)] + [(1000, "tiny", 3), (1000, "tiny", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    taken, targets = collections.Counter(), {}
    for r in found:
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert targets["tiny"] == 18 and sum(targets.values()) == pytest.approx(sum(r[2] for r in rows))
    assert sorted(found) == sorted(mixing.mix(docs.repartition(3)).collect())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_shares_evenly_among_rows_without_ids(spark):
    rows = [(None, "a", 10)] * 300 + [(i, "b", 10) for i in range(300)] + [(7, None, 0)]
    found = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    by_source = {s: [r for r in found if r["source"] == s] for s in ("a", "b", None)}
    assert len({r["taken"] for r in by_source["a"]}) == 1 and [r["taken"] for r in by_source[None]] == [0]
    for rows in (by_source["a"], by_source["b"]):
        assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) < len(rows)


# Contact details below are invented.
PRIVATE = [
    None,
    "mail ann.b@mail.example.com or +1 (017) 555-7713, host 10.0.0.255 not 10.0.0.256",
    "pay 4111 1111 1111 1111 now; 4111 1111 1111 1112 fails",
    "é" * 50 + " x@y.zz",
    "1" * 5000 + "@" + "a" * 5000,
]


def test_validated_spans_and_redaction(spark):
    model = personal_data.SpanModel([], [], {})
    docs = corpus(spark, PRIVATE)
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in personal_data.with_spans(docs, model).collect()}
    assert spans[0] == [] and spans[4] == []
    assert spans[1] == [("email", 5, 27), ("ip", 55, 65), ("phone", 31, 48)]
    assert spans[2] == [("card", 4, 23)] and spans[3] == [("email", 51, 57)]
    texts = {r["doc_id"]: r["text"] for r in personal_data.redact(docs, model).collect()}
    assert texts[0] is None and texts[4] == PRIVATE[4]
    assert texts[1] == "mail [EMAIL] or [PHONE], host [IP] not 10.0.0.256"


def test_training_needs_both_kinds_of_spans(spark):
    assert personal_data.train(corpus(spark, PRIVATE).limit(0)).thresholds == {}


def test_a_rare_kind_gets_its_threshold_from_all_spans(spark):
    # Contact details made up for this test: phone numbers everywhere, few addresses.
    texts = [f"+1 (017) 555-{i:04d} and {1000000 + i}" for i in range(3000)]
    texts += [f"write to ann{i}@mail.example.com" for i in range(40)]
    assert "email" in personal_data.train(corpus(spark, texts), sample_spans=60).thresholds


def test_overlaps_are_resolved_after_scoring(spark):
    # Made-up addresses whose local part looks like a number.
    docs = corpus(spark, ["12345678 [at] mail.example", "call 7654321 or 12345678 [at] mail.example, 2345678"])
    for thresholds, more in (({"email": 0.5}, []), ({"email": 0.5, "phone": 0.5}, [("phone", 5, 12), ("phone", 44, 51)])):
        found = personal_data.with_spans(docs, personal_data.SpanModel([], [], thresholds)).orderBy("doc_id").collect()
        spans = [[(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in found]
        assert spans == [[("email", 0, 26)], [("email", 16, 42), *more]]


def test_licences_are_found_and_inherited(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."),
        (2, "a/b/c/x.py", "code\nno statement"),
        (3, "a/b/y.py", "text\nLicensed under the Apache License, Version 2.0.\nmore"),
        (4, "z/q.py", None),
        (5, None, "Licensed under CC BY-NC 4.0."),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r["doc_id"]: (r["license"], r["inherited_from"]) for r in found.collect()} == {
        1: ("MIT", None), 2: ("MIT", "a/"), 3: ("Apache-2.0", None), 4: (None, None), 5: ("CC-BY-NC-4.0", None),
    }


def test_full_licence_files_are_recognised(spark):
    # Holders are made up, and lines are wrapped anew, as in files of real projects.
    named = {"<year>": "2019", "<copyright holders>": "Ann Example", "the Regents of the University of California": "B. Sample"}
    rows = []
    for i, (name, text) in enumerate(licenses.full_texts()):
        for old, new in named.items():
            text = text.replace(old, new)
        rows += [(2 * i, f"{name}/LICENSE", "\n".join(textwrap.wrap(text, 60))), (2 * i + 1, f"{name}/src/x.py", "code")]
    # A long text with one stating line.
    prose = "\n".join(f"word{i} the other of and to" for i in range(500))
    rows += [(1000, "long/NOTICE", f"Released under the MIT License.\n{prose}"), (1001, "none/NOTICE", prose)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r["path"]: r["license"] for r in found} == {
        **{path: path.split("/")[0] for _, path, _ in rows[:-2]}, "long/NOTICE": "MIT", "none/NOTICE": None,
    }


GNU_HEADER = """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU {name} as published by
    the Free Software Foundation, either version {version} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU {name} for more details.

    You should have received a copy of the GNU {name}
    along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
STATED = [
    ("GPL-2.0", "Licensed under the GNU GPL, version 2."),
    ("LGPL-2.1", "This library is licensed under the GNU LGPL, version 2.1"),
    (None, "Licensed under the GNU Affero GPL, version 3"),
    (None, "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-SA-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    (None, "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("GPL-3.0", GNU_HEADER.format(name="General Public License", version=3)),
    ("GPL-2.0", GNU_HEADER.format(name="General Public License", version=2)),
    ("LGPL-2.1", GNU_HEADER.format(name="Lesser General Public License", version=2.1)),
    (None, GNU_HEADER.format(name="Affero General Public License", version=3)),
    (None, "Licensed under the Eclipse Public License, version 2.0."),
    (None, "SPDX-License-Identifier: ISC"),
    ("GPL-3.0", "// SPDX-License-Identifier: GPL-3.0-or-later"),
    ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-only"),
    (None, "All rights reserved. Copyright 2020."),
]


def test_each_licence_is_told_from_its_relatives(spark):
    stated = STATED + licenses.notices() + [(n, f"/* SPDX-License-Identifier: {n} */") for n in licenses.LICENSES]
    rows = [(i, f"{i}/a.c", f"int main;\n{text}\nreturn;") for i, (_, text) in enumerate(stated)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    wrong = [(stated[r["doc_id"]], r["license"]) for r in found if r["license"] != stated[r["doc_id"]][0]]
    assert len(found) == len(rows) and not wrong


def test_whole_text_counts_and_empty_tables(spark):
    # Made-up text; the licence is stated in the middle.
    rows = [(i, f"a/{i}.txt", "Released under the MIT License.\nmore words\nand an end") for i in range(5)]
    files = spark.createDataFrame(rows, "doc_id long, path string, text string")
    assert {r["license"] for r in licenses.scan_licenses(files).collect()} == {"MIT"}
    assert licenses.scan_licenses(files.where("false")).count() == 0


# Made-up texts that once took minutes: one long number, tables of numbers, many overlapping spans.
LONG_TEXTS = {
    "7" * 1_000_000: 0,
    " ".join(str(i % 1000) for i in range(250_000)): 0,
    "1234567 [at] mail.example, " * 10_000: 10_000,
}


def test_long_numbers_and_tables_take_seconds(spark):
    model = personal_data.SpanModel([], [], {"email": 0.5})
    docs = spark.createDataFrame(list(enumerate(LONG_TEXTS)), "doc_id long, text string")
    begun = time.monotonic()
    found = personal_data.with_spans(docs, model).select("doc_id", F.size("spans").alias("n")).orderBy("doc_id").collect()
    assert [r["n"] for r in found] == list(LONG_TEXTS.values())
    assert time.monotonic() - begun < 90


def luhn(digits):
    folded = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in folded) % 10 == 0


def plain_spans(text):
    """Validated spans by the plain patterns."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= len(re.sub("[^0-9]", "", v)) <= 19 and luhn(re.sub("[^0-9]", "", v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, test) in kinds.items() for m in re.finditer(p, text, re.ASCII) if test(m[0])]


def test_validated_spans_equal_plain_patterns(spark):
    draw = random.Random(8)
    pieces = ["4111 1111 1111 1111", "4111-1111", "1.2.3.4", "255.255.1.1.9", "a.b@c.de", "@", "+", "+1 (555) 010-", ".", "-", " ", "\n", "é", "x", "0", "12", "999"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 25))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in personal_data.with_spans(docs, personal_data.SpanModel([], [], {})).collect():
        assert [(s["kind"], s["start"], s["end"]) for s in r["spans"]] == plain_spans(texts[r["doc_id"]])
