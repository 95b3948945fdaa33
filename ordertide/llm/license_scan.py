"""Finding license notices with ordered signature rules.

A rule is a regular expression over a text's words, a keyword (or the start of
a phrase) without which it can't match, and a priority.  Only the rules whose
keyword a text has are tried.  Where detections overlap, one that lies within another of the same or
a higher priority is suppressed, so "GNU Lesser General Public License v2.1"
is not reported as some version of the plain one as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.llm.rows import slices

#: Phrases that are always reported, with their labels.
PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

#: Priority, keyword, label, expression.  Words are lower case and divided by
#: one blank, so "Apache-2.0" reads "apache 2 0"; L stands for license or licence,
#: V for the word before a version number, which may be missing.
NOTICES = r"""
9 | apache | apache-2.0 | apache (software )?L V2( 0)?|apache 2 0
9 | apache | apache-1.1 | apache (software )?L V1 1|apache 1 1
9 | apache | apache-1.0 | apache (software )?L V1 0|apache 1 0
9 | licenses license 2 0 | apache-2.0 | apache org licenses license 2 0
5 | apache | apache | apache (software )?L
9 | mit l | mit | (under|of) the (terms of the )?mit L|the mit L mit
5 | mit l | mit | mit L
9 | e mit | mit | L mit
9 | r mit | mit | identifier mit
9 | permission is hereby | mit | permission is hereby granted free of charge to any person obtaining a copy of this software
9 | permission to use copy | isc | permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted
9 | mit no attr | mit-0 | mit no attribution
9 | bsd | bsd-2-clause | (bsd 2 clause|2 clause bsd|simplified bsd|freebsd) L|bsd 2 clause|2 clause bsd
9 | bsd | bsd-3-clause | (bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd) L|bsd 3 clause|3 clause bsd
9 | bsd | bsd-4-clause | (bsd 4 clause|4 clause bsd|original bsd) L|bsd 4 clause|4 clause bsd
9 | bsd | 0bsd | 0bsd|(bsd zero clause|zero clause bsd)( L)?
5 | bsd | bsd | bsd( style)? L
8 | redistribution and use | bsd | redistribution and use in source and binary forms with or without modification are permitted
9 | to endorse | bsd-3-clause | neither the name of .{1,80}? nor the names of its contributors may be used to endorse
9 | isc | isc | isc L|(L|identifier) isc
9 | mozilla pub | mpl-1.0 | mozilla public L V1 0
9 | mozilla pub | mpl-1.1 | mozilla public L V1 1
9 | mozilla pub | mpl-2.0 | mozilla public L V2( 0)?
5 | mozilla pub | mpl | mozilla public L
9 | mpl | mpl-2.0 | mpl ?v? ?2( 0)?
9 | eclipse pub | epl-1.0 | eclipse public L V1( 0)?
9 | eclipse pub | epl-2.0 | eclipse public L V2( 0)?
9 | eclipse dist | edl-1.0 | eclipse distribution L
5 | eclipse pub | epl | eclipse public L
9 | boost soft | bsl-1.0 | boost software L
9 | business source | busl-1.1 | business source L
9 | zlib | zlib | zlib( libpng)? L
9 | unlicense | unlicense | (the|identifier) unlicense
9 | unencumbered | unlicense | free and unencumbered software released into the public domain
9 | artistic l | artistic-1.0 | artistic L V1( 0)?
9 | artistic l | artistic-2.0 | artistic L V2( 0)?
5 | artistic l | artistic | artistic L
9 | cddl | cddl-1.0 | cddl ?v? ?1( 0)?
9 | cddl | cddl-1.1 | cddl ?v? ?1 1
9 | common development and | cddl | common development and distribution L
9 | common public l | cpl-1.0 | common public L
9 | european union pub | eupl-1.1 | european union public L V1 1
9 | european union pub | eupl-1.2 | european union public L V1 2
5 | european union pub | eupl | european union public L
9 | microsoft pub | ms-pl | microsoft public L
9 | microsoft rec | ms-rl | microsoft reciprocal L
9 | python soft | psf-2.0 | python software foundation L
9 | psf l | psf-2.0 | psf L
9 | php l | php-3.01 | php L V3 01
5 | php l | php | php L
9 | ruby l | ruby | ruby L
9 | terms as perl | perl | same terms as perl( itself)?
9 | openssl l | openssl | openssl L
9 | postgresql l | postgresql | postgresql L
9 | vim l | vim | vim L
9 | wtfpl | wtfpl | wtfpl
9 | what the fuck you want | wtfpl | do what the fuck you want to public L
9 | curl l | curl | curl L
9 | ncsa | ncsa | (university of illinois )?ncsa( open source)? L
9 | educational comm | ecl-2.0 | educational community L
9 | academic free | afl-3.0 | academic free L
9 | osl | osl-3.0 | osl 3 0
9 | open software l | osl | open software L
9 | database l | odbl-1.0 | open (data commons open )?database L
9 | open data commons attr | odc-by-1.0 | open data commons attribution L
9 | open data commons pub | pddl-1.0 | open data commons public domain dedication
9 | open government l | ogl-uk | open government L
9 | open font l | ofl-1.1 | (sil )?open font L
9 | responsible ai l | openrail | (open )?(and )?responsible ai L
9 | openrail | openrail | openrail( m)?
9 | community data l | cdla-permissive | community data L agreement permissive
9 | community data l | cdla-sharing | community data L agreement sharing
9 | universal perm | upl-1.0 | universal permissive L
9 | upl | upl-1.0 | upl 1 0
9 | server side pub | sspl-1.0 | server side public L
9 | elastic l | elastic-2.0 | elastic L
9 | commons clause | commons-clause | commons clause
9 | cecill | cecill | cecill( (a|b|c|1 0|2 0|2 1))?
9 | x11 l | x11 | x11 L
9 | w3c soft | w3c | w3c software( and document)? (notice|L)
9 | unicode | unicode | unicode( inc)? L
9 | beerware | beerware | beerware
9 | the public domain | public-domain | (is|are|been|placed|released|dedicated) (in|into|to) the public domain
8 | zero | cc0-1.0 | creative commons zero|cc zero
9 | cc0 | cc0-1.0 | cc0( 1 0)?
4 | copyright | copyright | copyright (c )?(19|20)\d\d|copyright c
4 | rights reserved | reserved | (all|some|no) rights reserved
7 | confidential and pro | proprietary | confidential and proprietary
7 | proprietary | proprietary | proprietary (and confidential|software|L)
7 | permission | reserved | (reproduced|reproduction|copied|distributed) (in any form )?without (the )?(prior )?(written )?permission
5 | tous droits | reserved | tous droits (reserves|réservés)
5 | los derechos | reserved | todos los derechos reservados
5 | vorbehalten | reserved | alle rechte vorbehalten
5 | diritti | reserved | tutti i diritti riservati
5 | direitos | reserved | todos os direitos reservados
"""
#: The GNU family: label, start of its name, name, versions, short names.
GNU = (
    ("agpl", "affero gen", "(gnu )?affero general public L", ("3",), "agpl"),
    ("lgpl", "lesser gen", "(gnu )?lesser general public L", ("2.1", "3"), "lgpl"),
    ("lgpl", "library gen", "(gnu )?library general public L", ("2",), None),
    ("gfdl", "free doc", "(gnu )?free documentation L", ("1.1", "1.2", "1.3"), "gfdl"),
    ("gpl", "general public l", "(gnu )?general public L", ("1", "2", "3"), "gpl"),
)
CC_PARTS = {"by": "attribution", "by-sa": "attribution share ?alike", "by-nd": "attribution no ?deriv(ative)?s", "by-nc": "attribution non ?commercial", "by-nc-sa": "attribution non ?commercial share ?alike", "by-nc-nd": "attribution non ?commercial no ?deriv(ative)?s"}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Names that stand after "SPDX-License-Identifier:", beside those above.
SPDX = """
0BSD AFL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-1.1 Apache-2.0 APSL-2.0 Artistic-2.0 BlueOak-1.0.0 BSD-1-Clause
BSD-2-Clause BSD-2-Clause-Patent BSD-3-Clause BSD-3-Clause-Clear BSD-4-Clause BSL-1.0 BUSL-1.1 CAL-1.0 CC-BY-4.0
CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 CDDL-1.1 CECILL-2.1 CERN-OHL-P-2.0 CERN-OHL-S-2.0 CERN-OHL-W-2.0 CPL-1.0 ECL-2.0 EFL-2.0
EPL-1.0 EPL-2.0 EUPL-1.1 EUPL-1.2 FTL GFDL-1.3-only GFDL-1.3-or-later GPL-1.0-only GPL-2.0-only GPL-2.0-or-later
GPL-3.0-only GPL-3.0-or-later HPND ICU IPL-1.0 ISC LGPL-2.0-only LGPL-2.0-or-later LGPL-2.1-only LGPL-2.1-or-later
LGPL-3.0-only LGPL-3.0-or-later LPPL-1.3c MirOS MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL MS-RL MulanPSL-2.0 NCSA ODbL-1.0 OFL-1.1
OSL-3.0 PHP-3.01 PostgreSQL PSF-2.0 QPL-1.0 Ruby SSPL-1.0 Unicode-3.0 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-2.1
"""


class Rule(NamedTuple):
    priority: int
    keyword: bytes
    label: str
    pattern: re.Pattern


def rules() -> list[Rule]:
    """All rules, the highest priority first and then as written."""
    found = []

    def add(priority: int, keyword: str, label: str, expression: str) -> None:
        expression = expression.replace("L", "(?:license|licence)").replace("V", "(?:version |v ?)?")
        found.append(Rule(priority, keyword.encode(), label, re.compile(f"(?<= )(?:{expression})(?= )")))

    for line in NOTICES.strip().splitlines():
        priority, keyword, label, expression = (x.strip() for x in line.split(" | ", 3))
        add(int(priority), keyword, label, expression)
    later = "( of the L)? or (at your option )?any later( version)?| or later"
    for label, keyword, name, versions, short in GNU:
        for v in versions:
            number = v.replace(".", " ") + ("" if "." in v else "( 0)?")
            dotted = v if "." in v else f"{v}.0"
            names = {keyword: f"{name} (as published by the free software foundation )?(either )?V{number}"}
            if short:
                names[short] = f"{short} ?v? ?{number}"
            for key, text in names.items():
                add(8, key, f"{label}-{dotted}-only", text)
                add(9, key, f"{label}-{dotted}-or-later", f"{text}({later})")
        add(5 if label == "gpl" else 6, keyword, label, name)
    for code, name in CC_PARTS.items():
        words = code.replace("-", " ")
        for v in CC_VERSIONS:
            number = v.replace(".", " ")
            add(9, f"cc {words} {number}", f"cc-{code}-{v}", f"cc {words} {number}")
            add(9, "creative commons", f"cc-{code}-{v}", f"creative commons {name} {number}( international| unported)?( L)?")
        add(7, "creative commons", f"cc-{code}", f"creative commons {name}")
        add(7, f"cc {words}", f"cc-{code}", f"cc {words}")
    for name in SPDX.lower().split():
        add(9, "spdx", name, "spdx L identifier " + name.replace("-", " ").replace(".", " "))
    return sorted(found, key=lambda r: -r.priority)


class Found(NamedTuple):
    start: int
    end: int
    priority: int
    label: str


def _resolved(found: list[Found]) -> list[Found]:
    """Without those that lie within one of the same or a higher priority."""
    kept: list[Found] = []
    # The furthest end so far by priority: all of these start no later.
    ends = dict.fromkeys({f.priority for f in found}, -1)
    for f in sorted(found, key=lambda f: (f.start, -f.end, -f.priority)):
        if all(end < f.end for priority, end in ends.items() if priority >= f.priority):
            kept.append(f)
        ends[f.priority] = max(ends[f.priority], f.end)
    return kept


def _phrases(text: bytes) -> Iterator[dict]:
    for phrase, label in PHRASES.items():
        wanted = b" " + phrase + b" "
        word = before = 0
        at = text.find(wanted)
        while at >= 0:
            word += text.count(b" ", before, at)
            yield {"word": word, "label": label}
            before, at = at, text.find(wanted, at + 1)


_SEPARATE = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    by_keyword: dict[bytes, list[Rule]] = {}
    for r in rules():
        by_keyword.setdefault(r.keyword, []).append(r)
    for batch in batches:
        for part, texts in slices(batch):
            out = {k: [] for k in ("n_words", "places", "labels", "score")}
            for raw in texts.to_pylist():
                words = raw.translate(_SEPARATE).split()
                text = b" " + b" ".join(words) + b" "
                tried = [r for keyword, some in by_keyword.items() if keyword in text for r in some]
                decoded = text.decode() if tried else ""
                kept = _resolved([Found(*m.span(), r.priority, r.label) for r in tried for m in r.pattern.finditer(decoded)])
                out["n_words"].append(len(words))
                out["places"].append(list(_phrases(text)))
                out["labels"].append(sorted({k.label for k in kept}))
                out["score"].append(max((k.priority / 9 for k in kept), default=0.0))
            types = (pa.int64(), pa.list_(pa.struct([("word", pa.int64()), ("label", pa.string())])), pa.list_(pa.string()), pa.float64())
            columns = {n: part.column(n) for n in part.schema.names if n != "text"}
            columns |= {k: pa.array(v, t) for (k, v), t in zip(out.items(), types, strict=True)}
            yield pa.record_batch(list(columns.values()), list(columns))


def find_licenses(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Ids of ``docs`` (``text``) with ``n_words``, the ``places`` of PHRASES
    (index of the first word, label), the ``labels`` of the detections that
    stand, and a ``score`` from 0 (none) to 1 (a full notice with its version).

    Words are runs of letters and digits.  Null and empty texts have none.
    """
    source = docs.select(F.col(id_column).alias("__id"), F.col("text").cast("binary").alias("text"))
    kind = source.schema["__id"].dataType.simpleString()
    out = source.mapInArrow(_scan, f"__id {kind}, n_words bigint, places array<struct<word:bigint,label:string>>, labels array<string>, score double")
    return out.withColumnRenamed("__id", id_column)
