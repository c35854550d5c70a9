"""Licence families told from their neighbours.  The texts around the notices and the unlisted licences are made up for the test."""

import pytest

from tidemark.llm import licences

GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published by the Free Software "
       "Foundation, either version {1} of the License, or (at your option) any later version. This program is distributed in the hope that it will be "
       "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {0} for more "
       "details. You should have received a copy of the {0} along with this program.")
NOTICES = {
    "GPL-2.0": [GNU.format("GNU General Public License", 2), "This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": [GNU.format("GNU General Public License", 3), "This work is licensed under the GNU General Public License, version 3."],
    "GPL": ["You may copy it under the terms of the GNU General Public License."],
    "LGPL": [GNU.format("GNU Lesser General Public License", "2.1"), "Licensed under the GNU Lesser General Public License, version 3."],
    "AGPL": [GNU.format("GNU Affero General Public License", 3), "Licensed under the GNU Affero General Public License, version 3."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "It is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "It is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC0-1.0": ["Released under CC0 1.0."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", "Released under the ISC License."],
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software.", "Released under the MIT License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted."],
    "unknown": ["Licensed under the Zephyr Data License.", "Released under the terms of the Old Harbour licence."],
}
STORY = "Rain fell on the old town and nobody went out before noon. "


@pytest.fixture(scope="module")
def model():
    return licences.train([STORY, "The harbour lay still, and the boats were white with frost.", "She counted the letters twice and put them away."])


@pytest.mark.parametrize("name", NOTICES)
@pytest.mark.parametrize("around", ["", STORY * 6])
def test_each_family_is_told_from_its_neighbours(model, name, around):
    found = model.find([f"{around}{notice} {around}" for notice in NOTICES[name]])
    assert [(text, licences.NAMES[kind]) for text, kind, _ in found] == [(i, name) for i in range(len(NOTICES[name]))]


def test_ordinary_text_holds_no_licence(model):
    assert model.find([STORY * 50, "", "The poet took some licence with the facts."]) == []


@pytest.mark.parametrize("word", ["from", "Of", "the,", "software", "License"])
def test_runs_of_one_word_neither_hide_nor_make_a_notice(model, word):
    found = model.find([f"{word} " * 40 + "\nLicensed under CC BY-NC 4.0.", f"{word} " * 60])
    assert [(text, licences.NAMES[kind]) for text, kind, _ in found] == [(0, "CC-BY-NC-4.0")]
