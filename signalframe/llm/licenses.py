"""Licences named or quoted in a text, by templates with optional and replaceable regions.

A template is plain wording with two kinds of markup: ``<<optional>> ... <<end>>``
may be missing, and ``<<any:N>>`` stands for up to N words of any kind.  Each
template becomes an automaton over words; a text matches where all mandatory
words stand in order with nothing else between them.  Case, punctuation and
line breaks do not count.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalframe.llm.words import ALPHANUMERIC, blocks, text_bytes, words

#: Licence names whose every place is counted, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_BSD_CONDITIONS = (
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions "
    "are met <<any:2>> redistributions of source code must retain the above copyright notice this list of conditions and the following "
    "disclaimer <<any:2>> redistributions in binary form must reproduce the above copyright notice this list of conditions and the following "
    "disclaimer in the documentation and or other materials provided with the distribution ")
_BSD_DISCLAIMER = (
    "this software is provided by <<any:12>> as is and any express or implied warranties including but not limited to the implied warranties "
    "of merchantability and fitness for a particular purpose are disclaimed in no event shall <<any:12>> be liable for any direct indirect "
    "incidental special exemplary or consequential damages including but not limited to procurement of substitute goods or services loss of "
    "use data or profits or business interruption however caused and on any theory of liability whether in contract strict liability or tort "
    "including negligence or otherwise arising in any way out of the use of this software even if advised of the possibility of such damage")

#: Wording of licence notices and texts, with labels as in the SPDX list.
TEMPLATES = {
    "gpl-3.0": "gnu general public license <<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version 3",
    "gpl-2.0": "gnu general public license <<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version 2",
    "lgpl": "gnu lesser general public license",
    "agpl-3.0": "gnu affero general public license",
    "apache-2.0": "apache license version 2 <<optional>> 0 <<end>>",
    "mpl-2.0": "mozilla public license <<optional>> version <<end>> <<optional>> v <<end>> 2 0",
    "cc0-1.0": "cc0 1 0 <<optional>> universal <<end>>",
    "cc-by-4.0": "cc by 4 0",
    "cc-by-sa-4.0": "cc by sa 4 0",
    "cc-by-nc-4.0": "cc by nc 4 0",
    "cc-by-nd-4.0": "cc by nd 4 0",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of <<any:12>> and associated documentation files "
           "<<optional>> the software <<end>> to deal in the software without restriction including without limitation the rights to use "
           "copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
           "furnished to do so subject to the following conditions <<any:2>> the above copyright notice and this permission notice "
           "<<optional>> including the next paragraph <<end>> shall be included in all copies or substantial portions of the software "
           "<<any:2>> the software is provided as is without warranty of any kind express or implied including but not limited to the "
           "warranties of merchantability fitness for a particular purpose and <<optional>> noninfringement <<end>> "
           "<<optional>> non infringement <<end>> in no event shall <<any:12>> be liable for any claim damages or other liability whether in "
           "an action of contract tort or otherwise arising from out of or in connection with the software or the use or other dealings in "
           "the software",
    "isc": "permission to use copy modify and <<optional>> or <<end>> distribute this software for any purpose with or without fee is hereby "
           "granted provided that the above copyright notice and this permission notice appear in all copies the software is provided as is "
           "and <<any:12>> disclaims all warranties with regard to this software including all implied warranties of merchantability and "
           "fitness in no event shall <<any:12>> be liable for any special direct indirect or consequential damages or any damages whatsoever "
           "resulting from loss of use data or profits whether in an action of contract negligence or other tortious action arising out of or "
           "in connection with the use or performance of this software",
    "bsd-2-clause": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause": _BSD_CONDITIONS + "<<any:2>> neither the name of <<any:12>> nor the names of its contributors may be used to endorse or "
                    "promote products derived from this software without specific prior written permission " + _BSD_DISCLAIMER,
}
START = 2
"""Mandatory words at the start of every template that candidates are looked up by."""


class Automaton(NamedTuple):
    """``reads[i]`` is the word that leads from state i to i + 1, or None for any; ``skips[i]`` are states reached for free."""

    label: str
    reads: list[int | None]
    skips: dict[int, list[int]]


def _hashes(text: str) -> list[int]:
    return words(*text_bytes(pa.array([text])), ALPHANUMERIC).hash.tolist()


def compiled(label: str, template: str) -> Automaton:
    """The automaton of a template; markup may not stand within its first two words."""
    reads: list[int | None] = []
    skips: dict[int, list[int]] = {}
    opened = None
    for part in re.split(r"(<<.*?>>)", template):
        if part == "<<optional>>":
            opened = len(reads)
        elif part == "<<end>>":
            skips.setdefault(opened, []).append(len(reads))
        elif part.startswith("<<any:"):
            most = int(part[6:-2])
            for i in range(most):
                skips.setdefault(len(reads) + i, []).append(len(reads) + most)
            reads += [None] * most
        else:
            reads += _hashes(part)
    if len(reads) < START or None in reads[:START] or min(skips, default=START) < START:
        raise ValueError(f"the template of {label} needs {START} mandatory words at its start")
    return Automaton(label, reads, skips)


def accepts(automaton: Automaton, text: np.ndarray) -> bool:
    """Whether the automaton accepts a prefix of a sequence of word hashes."""

    def closed(states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            for after in automaton.skips.get(todo.pop(), ()):
                if after not in states:
                    states.add(after)
                    todo.append(after)
        return states

    states, end = closed({0}), len(automaton.reads)
    for word in text[: end + 1].tolist():
        if end in states:
            return True
        states = closed({s + 1 for s in states if automaton.reads[s] is None or automaton.reads[s] == word})
        if not states:
            return False
    return end in states


def license_matches(documents: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> DataFrame:
    """One row per document with the licences that its whole text names or quotes.

    ``n_words`` counts words of letters and digits; ``n_base`` the places of
    ``phrases``, the first and last of which start at ``first_word`` and
    ``last_word``; ``base_labels`` and ``labels`` (those of templates too) are
    distinct, sorted and joined by commas.  ``score`` is 1 where a template's
    full wording stands, 0.5 where only a name does, else 0.  Null text counts as empty.
    """
    phrases, templates = PHRASES if phrases is None else phrases, TEMPLATES if templates is None else templates
    base = [compiled(label, text) for text, label in phrases.items()]
    automata = base + [compiled(label, text) for label, text in templates.items()]
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]

    def scan(batches):
        for batch in batches:
            offsets, data = text_bytes(batch.column("text"))
            ids, rows = batch.column("doc_id").to_pylist(), []
            for begin, end in blocks(offsets):
                found = words(offsets[begin : end + 1], data, ALPHANUMERIC)
                bounds = np.searchsorted(found.row, np.arange(end - begin + 1))
                places: dict[int, list[int]] = {}
                named: dict[int, tuple[set, set]] = {}
                for k, automaton in enumerate(automata):
                    first, second = (np.uint64(w) for w in automaton.reads[:START])
                    for i in np.flatnonzero((found.hash[:-1] == first) & (found.hash[1:] == second)).tolist():
                        row = int(found.row[i])
                        if accepts(automaton, found.hash[i : min(i + len(automaton.reads) + 1, bounds[row + 1])]):
                            labels = named.setdefault(row, (set(), set()))[k >= len(base)]
                            labels.add(automaton.label)
                            if k < len(base):
                                places.setdefault(row, []).append(i - int(bounds[row]))
                for row in range(end - begin):
                    at, (own, quoted) = places.get(row, []), named.get(row, (set(), set()))
                    rows.append((ids[begin + row], int(bounds[row + 1] - bounds[row]), len(at), min(at, default=None), max(at, default=None),
                                 ",".join(sorted(own)), ",".join(sorted(own | quoted)), 1.0 if quoted else 0.5 if own else 0.0))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark, data_dir: str) -> DataFrame:
    """The licences of every document."""
    return license_matches(spark.read.parquet(f"{data_dir}/documents.parquet"))
