"""Licence notices: held-out wordings, ordinary sentences, odd rows, and the document table."""

from __future__ import annotations

import re

import pytest

from tillroll.llm.licence_notices import NO_NOTICE, NOTICES
from tillroll.llm.licences import cue, document_licences, find_licences, train

SCHEMA = "doc_id long, text string, paragraph string, family int"

# Wordings that the training notices do not have.
NEW_WORDINGS = {
    "This tool is released under the MIT license, see the file.": "mit",
    "The code is licensed under the Apache License, Version 2.0 (the 'License')": "apache",
    "© 2020 Someone. Licensed under the GNU General Public License, version 2.": "gpl",
    "Licensed under the GNU Lesser General Public License, version 3.": "lgpl",
    "All photos are licensed under CC BY-SA 4.0": "cc-by-sa",
    "Licensed under CC BY-NC 4.0 by its author": "cc-by-nc",
    "His driving licence was released under the new version of the law.": None,
    "We read the license agreement and the public license fee rules.": None,
    "Distributed under the terms of the GNU GPL v3.": "gpl",
    "CC BY-SA 4.0": "cc-by-sa",
    "All rights reserved.": None,
}


@pytest.fixture(scope="module")
def model():
    return train()


def test_known_and_new_wordings(spark, model):
    texts = NEW_WORDINGS | {t: family for family, notices in NOTICES.items() for t in notices} | dict.fromkeys(NO_NOTICE)
    assert all(re.search(cue(model.templates, 0.6), t.lower()) for notices in NOTICES.values() for t in notices)
    docs = spark.createDataFrame([(i, f"Some words.\n{t}\r\nMore", "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = find_licences(docs, model).collect()
    assert {(r.doc_id, r.family) for r in rows} == {(i, f) for i, f in enumerate(texts.values()) if f}
    assert {r.paragraph for r in rows} == {1} and all(r.text in texts for r in rows)


BSD = """Copyright (c) 2020, Someone
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer."""


def test_wrapped_notices(spark, model):
    texts = [BSD, "Licensed under CC BY-\nSA 4.0.\nReleased under the MIT License.", "\n".join("Released under the GNU Affero General Public License.".split())]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    found = sorted((r.doc_id, r.paragraph, r.family) for r in find_licences(docs, model).collect())
    assert found == [(0, 3, "bsd"), (1, 0, "cc-by-sa"), (1, 2, "mit"), (2, 0, "agpl")]


def test_odd_rows(spark, model):
    notice = "Released under the MIT License."
    rows = [(1, None, None, None), (2, "", "", 0), (None, notice, None, 1), (3, f"{notice}\n{notice}", "x", 1), (3, f"{notice}\n{notice}", "x", 1)]
    rows.append((4, "word license " * 50_000, "x", 1))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = find_licences(docs, model).collect()
    assert sorted((r.doc_id or 0, r.paragraph) for r in found) == [(0, 0), (3, 0), (3, 1)]
    assert find_licences(docs.limit(0), model).count() == 0


def test_every_notice_of_the_documents_is_found(spark, sf001):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    mentioned = {i for i, t in texts.items() if re.search("(MIT|Apache|Public) License|CC BY", t)}
    found = document_licences(spark, sf001).collect()
    assert {r.doc_id for r in found} == mentioned and mentioned
