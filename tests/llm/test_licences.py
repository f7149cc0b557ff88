"""Licence notices that the model has not seen, against ordinary sentences in the same words."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from memberlens.llm.licences import _notices, fit_licence_model, read_paragraphs
from memberlens.llm.textscan import slices
from tests.conftest import data_dir

NOTICES = [
    ("agpl", "See the GNU Affero General Public License for the full terms."),
    ("agpl", "This server is licensed under the GNU Affero General Public License."),
    ("apache", "This module is licensed under the Apache License 2.0."),
    ("apache", "Distributed under the Apache License, Version 2.0"),
    ("boost", "Code in this folder is under the Boost Software License."),
    ("boost", "Use is subject to the Boost Software License, Version 1.0."),
    ("bsd", "This package is released under the BSD 2-Clause License."),
    ("bsd", "The code is governed by a BSD-style license that is in the LICENSE file."),
    ("cc-by-sa", "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License."),
    ("epl", "All content is made available under the terms of the Eclipse Public License 2.0"),
    ("epl", "This plugin is licensed under the Eclipse Public License, version 2.0."),
    ("gpl", "This tool is released under the GNU General Public License version 2."),
    ("isc", "ISC License applies to all files"),
    ("isc", "This script is under the ISC License, like the rest."),
    ("gpl", "The driver may be copied under the GNU General Public License, version 2 or later."),
    ("isc", "Permission to use, copy, modify, and distribute this software for any purpose is hereby granted"),
    ("lgpl", "The library is licensed under the GNU Lesser General Public License."),
    ("mit", "The project is released under the MIT License."),
    ("mpl", "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("public-domain", "The author has dedicated this work to the public domain."),
    ("reserved", "Copyright 2024 The Authors. All rights reserved."),
    ("unlicense", "This is free and unencumbered software, released into the public domain."),
]
ORDINARY = [
    "The domain of public works is dedicated to the people of the city",
    "He lost his license after driving too fast.",
    "A license to hunt costs ten dollars a year.",
    "The publisher owns the copyright of her early novels.",
    "The reform gave women the same rights as men.",
    "Two tables were reserved for the guests from the north.",
    "The general spoke to the public about the new law.",
    "The museum was released from the terms of the old agreement.",
    "An eclipse of the moon is visible to the general public tonight.",
    "The software was written by students of the institute.",
    "The council granted permission to use the hall for free.",
    "Lesser known works of the painter are in the public gallery.",
    "The boost in sales followed the release of the new version.",
    "The foundation supports creative work in the commons of the village.",
    "They can modify the plan under the conditions of the contract.",
    "The source of the noise was a machine in the file room.",
    "The rights to the film were sold to a company in London.",
    "The bill on copyright was subject to a long debate.",
    "Without a fee, the public may use the lake for any purpose.",
    "Attribution of the painting to the master is uncertain.",
]
#: Not looked at while the known notices were chosen.
FRESH = [
    ("agpl", "The service is free software under the GNU Affero General Public License, version 3."),
    ("apache", "You may use these scripts under the Apache License, Version 2.0."),
    ("boost", "Subject to the Boost Software License, Version 1.0, see the file."),
    ("bsd", "All examples are available under the BSD 3-Clause License."),
    ("cc-by", "Photos are licensed under a Creative Commons Attribution 4.0 International License."),
    ("epl", "The editor is published under the Eclipse Public License."),
    ("gpl", "The game is distributed under the GNU General Public License."),
    ("isc", "Our parser is licensed under the ISC License."),
    ("lgpl", "Link freely: the GNU Lesser General Public License applies."),
    ("mit", "Everything here is under the MIT License."),
    ("mpl", "The browser is covered by the Mozilla Public License 2.0."),
    (None, "The pilot renewed his license at the office of the agency."),
    (None, "The singer sued over the copyright of the melody."),
    (None, "The minister spoke of the rights of children."),
    (None, "A room was reserved in the name of the general."),
    (None, "The prisoners were released on the terms of the king."),
    (None, "The town opened a public garden under the old bridge."),
    (None, "Permission was granted to film in the station."),
    (None, "The company sells software to any person with a computer."),
    (None, "The map is subject to errors in its early versions."),
    (None, "The source of the story is a letter from the author."),
    (None, "They agreed to distribute the food without charge."),
]


@pytest.fixture(scope="module")
def model():
    texts = pq.read_table(os.path.join(data_dir(), "sf0.001", "documents.parquet"), columns=["text"]).column(0).to_pylist()
    return fit_licence_model([t for t in texts if t and t.strip()][:400])


@pytest.mark.parametrize(("lines", "share"), [(NOTICES + [(None, t) for t in ORDINARY], 0.95), (FRESH, 0.9)], ids=["known", "fresh"])
def test_unseen_notices_and_ordinary_sentences(model, lines, share):
    found = {}
    for i, notice in _notices(model, read_paragraphs(next(slices(pa.array([t for _, t in lines]), 1 << 40)))):
        found.setdefault(i, notice["licence"])
    wrong = [(name, found.get(i), text) for i, (name, text) in enumerate(lines) if found.get(i) != name]
    right = sum(name is not None and found.get(i) == name for i, (name, _) in enumerate(lines))
    assert right >= share * sum(name is not None for name, _ in lines), wrong
    assert right >= share * len(found), wrong
