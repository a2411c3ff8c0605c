"""Signatures for licence detection.

Each pattern is a regular expression matched against normalised words joined by single spaces, so
it can ignore case, punctuation, comment markers and line breaks: "CC BY-NC 4.0" becomes
"cc by nc 4 0". ``<v>`` is a placeholder for an optional "version" before a number. Every pattern
must have a literal word outside all brackets. The longest such word is its prefilter keyword: the
pattern only runs on texts that contain it.
"""

import re
from typing import NamedTuple


class Signature(NamedTuple):
    """A rule that matches a licence reference or an excerpt of its text."""

    label: str
    pattern: str
    keyword: bytes
    priority: int
    confidence: float


# Unversioned names of the four most common licence families.
FAMILY_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Excerpts from licence texts.
_LICENSE_TEXT_PATTERNS = """
0bsd: distribute this software for any purpose with or without fee is hereby granted the software
agpl: your modified version must prominently offer all users interacting with it remotely
apache-2.0: licensed to the apache software foundation (asf )?under one or more contributor
apache-2.0: software distributed under the license is distributed on an as is basis
artistic: the copyright holder maintains some (semblance of )?artistic control
beerware: you can buy me a beer in return
bsd: redistribution and use in source and binary forms with or without modification are permitted
bsd: redistributions in binary form must reproduce the above copyright notice
bsd: governed by a bsd style licen[sc]e
bsd-3-clause: may be used to endorse or promote products derived from this software
bsd-4-clause: all advertising materials mentioning features or use of this software
bsl-1.0: to any person or organization obtaining a copy of the software and accompanying
busl-1.1: the licensor may make an additional use grant
cc0: has waived all copyright and related or neighbou?ring rights
cc0: has dedicated the work to the public domain by waiving
cddl: include this cddl header in each file
commons-clause: the license does not grant to you the right to sell the software
elastic-2.0: you may not provide the software to third parties as a hosted or managed service
epl: the accompanying program is provided under the terms of this eclipse
fsfap: copying and distribution of this file with or without modification are permitted
fsful: the free software foundation gives unlimited permission to copy
gfdl: with no invariant sections (with )?no front cover texts
gpl: you should have received a copy of the gnu general public licen[sc]e
hpnd: that both that copyright notice and this permission notice appear in supporting documentation
ijg: based in part on the work of the independent jpeg group
isc: distribute this software for any purpose with or without fee is hereby granted provided
json: the software shall be used for good not evil
lgpl: you should have received a copy of the gnu (lesser|library) general public licen[sc]e
lppl: this work has the lppl maintenance status
mit: permission is hereby granted free of charge to any person obtaining a copy
mit: shall be included in all copies or substantial portions of the software
mpl-2.0: if a copy of the mpl was not distributed with this file
mpl-2.0: this source code form is incompatible with secondary licenses
ofl: to any person obtaining a copy of the font software
openssl: includes software developed by the openssl project
php: this product includes php software freely available
postgresql: for any purpose without fee and without a written agreement is hereby granted
sqlite-blessing: in place of a legal notice here is a blessing
unicode: to any person obtaining a copy of the unicode data files
unlicense: this is free and unencumbered software released into the public domain
x11: the name of the x consortium shall not be used in advertising
zlib: the origin of this software must not be misrepresented
zlib: altered source versions must be plainly marked as such
"""

# Licence URLs.
_URL_PATTERNS = """
agpl: gnu org licenses agpl
apache-2.0: apache org licenses license 2 0
bsl-1.0: boost org license 1 0
cc-by: creativecommons org licenses by
cc-by-nc: creativecommons org licenses by nc
cc-by-nc-nd: creativecommons org licenses by (nc nd|nd nc)
cc-by-nc-sa: creativecommons org licenses by nc sa
cc-by-nd: creativecommons org licenses by nd
cc-by-sa: creativecommons org licenses by sa
cc0: creativecommons org publicdomain zero
epl: eclipse org legal epl
gfdl: gnu org (licenses|copyleft) fdl
gpl: gnu org (licenses|copyleft) gpl
lgpl: gnu org (licenses|copyleft) (lgpl|lesser)
lppl: latex project org lppl
mit: opensource org licenses? mit
mpl: mozilla org mpl
odbl: opendatacommons org licenses odbl
odc-by: opendatacommons org licenses by
ofl: scripts sil org ofl
pddl: opendatacommons org licenses pddl
public-domain: creativecommons org publicdomain mark
unlicense: unlicense org
"""

# Licence names that specify a version or variant.
_EXACT_NAME_PATTERNS = """
0bsd: 0bsd
0bsd: (bsd )?zero clause (bsd|licen[sc]e)
afl-2.1: academic free licen[sc]e <v>2 1
afl-3.0: academic free licen[sc]e <v>3( 0)?
agpl-3.0: (gnu )?affero general public licen[sc]e <v>3( 0)?
agpl-3.0: (gnu )?agpl <v>3( 0)?
agpl-3.0: agplv3
apache-1.1: apache (software )?licen[sc]e <v>1 1
apache-2.0: apache (software )?licen[sc]e <v>2( 0)?
apache-2.0: apache <v>2( 0)? licen[sc]ed?
apache-2.0: (identifier|licen[sc]e|under|under the) apache 2 0
apsl-2.0: apple public source licen[sc]e <v>2( 0)?
artistic-1.0: artistic (licen[sc]e )?<v>1 0
artistic-2.0: artistic (licen[sc]e )?<v>2 0
bsd-2-clause: bsd (2|two) clause( licen[sc]e)?
bsd-2-clause: (2|two) clause bsd( licen[sc]e)?
bsd-2-clause: simplified bsd licen[sc]e
bsd-2-clause: freebsd licen[sc]e
bsd-3-clause: bsd (3|three) clause( licen[sc]e)?
bsd-3-clause: (3|three) clause bsd( licen[sc]e)?
bsd-3-clause: (new|modified|revised) bsd licen[sc]e
bsd-4-clause: bsd (4|four) clause( licen[sc]e)?
bsd-4-clause: original bsd licen[sc]e
bsl-1.0: boost software licen[sc]e
bsl-1.0: identifier bsl 1 0
busl-1.1: business source licen[sc]e
busl-1.1: busl 1 1
cc-by: cc by [1-4] [05]
cc-by-nc: cc by nc
cc-by-nc: (creative commons )?attribution non ?commercial
cc-by-nc: (creative commons )?namensnennung (nicht kommerziell|keine kommerzielle nutzung)
cc-by-nc: (creative commons )?attribution pas d.{1,3}utilisation commerciale
cc-by-nc: (creative commons )?(atribución|reconocimiento) nocomercial
cc-by-nc-nd: cc by nc nd
cc-by-nc-nd: (creative commons )?attribution non ?commercial no ?deriv(s|atives|ative works)
cc-by-nc-sa: cc by nc sa
cc-by-nc-sa: (creative commons )?attribution non ?commercial share ?alike
cc-by-nd: cc by nd
cc-by-nd: (creative commons )?attribution no ?deriv(s|atives|ative works)
cc-by-nd: (creative commons )?namensnennung keine bearbeitung(en)?
cc-by-sa: cc by sa
cc-by-sa: (creative commons )?attribution share ?alike
cc-by-sa: (creative commons )?namensnennung weitergabe unter gleichen bedingungen
cc-by-sa: (creative commons )?attribution partage dans les mêmes conditions
cc-by-sa: (creative commons )?(atribución|reconocimiento) compartirigual
cc0: cc0( 1 0)?
cc0: creative commons zero
cddl-1.0: common development and distribution licen[sc]e <v>1 0
cddl-1.0: cddl <v>1 0
cddl-1.1: cddl <v>1 1
cdla-permissive: cdla permissive
cdla-sharing: cdla sharing
cecill-b: cecill b
cecill-c: cecill c
ecl-2.0: educational community licen[sc]e <v>2( 0)?
elastic-2.0: elastic licen[sc]e <v>2( 0)?
epl-1.0: eclipse public licen[sc]e <v>1( 0)?
epl-1.0: epl <v>1 0
epl-2.0: eclipse public licen[sc]e <v>2( 0)?
epl-2.0: epl <v>2 0
eupl-1.1: eupl <v>1 1
eupl-1.2: eupl <v>1 2
gfdl-1.2: gnu free documentation licen[sc]e <v>1 2
gfdl-1.3: gnu free documentation licen[sc]e <v>1 3
gfdl-1.3: gfdl <v>1 3
gpl-2.0: (gnu )?general public licen[sc]e <v>2( 0)?
gpl-2.0: gnu general public licen[sc]e as published by the free software foundation (either )?<v>2
gpl-2.0: (gnu )?gpl <v>2( 0)?
gpl-2.0: gplv2
gpl-3.0: (gnu )?general public licen[sc]e <v>3( 0)?
gpl-3.0: gnu general public licen[sc]e as published by the free software foundation (either )?<v>3
gpl-3.0: (gnu )?gpl <v>3( 0)?
gpl-3.0: gplv3
lgpl-2.0: (gnu )?library general public licen[sc]e <v>2( 0)?
lgpl-2.1: (gnu )?lesser general public licen[sc]e <v>2( 1)?
lgpl-2.1: (gnu )?lgpl <v>2 1
lgpl-2.1: lgplv2 1
lgpl-3.0: (gnu )?lesser general public licen[sc]e <v>3( 0)?
lgpl-3.0: (gnu )?lgpl <v>3( 0)?
lgpl-3.0: lgplv3
mit: (identifier|licensed under|released under) (the )?mit( licen[sc]e)?
mit-0: mit no attribution
mit-0: identifier mit 0
mpl-1.1: mozilla public licen[sc]e <v>1 1
mpl-1.1: mpl <v>1 1
mpl-2.0: mozilla public licen[sc]e <v>2( 0)?
mpl-2.0: mpl <v>2 0
mulanpsl-2.0: mulan (psl|permissive software licen[sc]e) <v>2
ofl-1.1: (sil )?open font licen[sc]e <v>1 1
ofl-1.1: ofl <v>1 1
ogl-3.0: open government licen[sc]e <v>3( 0)?
osl-3.0: open software licen[sc]e <v>3( 0)?
php-3.01: php licen[sc]e <v>3 01
polyform-noncommercial: polyform noncommercial
polyform-small-business: polyform small business
zpl-2.1: zope public licen[sc]e <v>2 1
"""

# Unversioned licence names and rights-reserved notices.
_NAME_PATTERNS = """
afl: academic free licen[sc]e
agpl: (gnu )?affero (general public licen[sc]e|gpl)
agpl: (gnu )?agpl
all-rights-reserved: all rights reserved
all-rights-reserved: alle rechte vorbehalten
all-rights-reserved: tous droits réservés
all-rights-reserved: todos los derechos reservados
all-rights-reserved: todos os direitos reservados
all-rights-reserved: tutti i diritti riservati
all-rights-reserved: alle rechten voorbehouden
apache: apache (software licen[sc]e|licence|licensed)
apsl: apple public source licen[sc]e
artistic: (perl|under the) artistic licen[sc]e
beerware: beer ware licen[sc]e
blueoak: blue oak model licen[sc]e
bsd: bsd (style )?licen[sc]ed?
cc: creative commons licen[sc]e
cc-by: creative commons (attribution|namensnennung|atribución|reconocimiento)
cddl: common development and distribution licen[sc]e
cdla: community data licen[sc]e agreement
cecill: cecill
commons-clause: commons clause
cpal: common public attribution licen[sc]e
cpl: common public licen[sc]e
cpol: code project open licen[sc]e
dl-de: datenlizenz deutschland
ecl: educational community licen[sc]e
edl: eclipse distribution licen[sc]e
epl: eclipse public licen[sc]e
etalab: licence ouverte
eupl: european union public licen[sc]e
eupl: eupl
fal: free art licen[sc]e
fal: licence art libre
ftl: freetype (project )?licen[sc]e
gfdl: gnu (free documentation licen[sc]e|fdl)
gpl: gnu (general public licence|public licen[sc]e|gpl)
gpl: under the gpl
gpl: licence publique générale gnu
gpl: licencia pública general (de )?gnu
hippocratic: hippocratic licen[sc]e
ipl: ibm public licen[sc]e
isc: isc licen[sc]e
isc: identifier isc
lgpl: (gnu )?(lesser|library) general public licen[sc]e
lgpl: (gnu )?lgpl
libpng: libpng licen[sc]e
lppl: latex project public licen[sc]e
mit: mit (licence|licensed|style licen[sc]e)
mit: expat licen[sc]e
mpl: mozilla public licen[sc]e
ms-pl: microsoft public licen[sc]e
ms-rl: microsoft reciprocal licen[sc]e
nasa: nasa open source agreement
ncsa: ncsa open source licen[sc]e
npl: netscape public licen[sc]e
odbl: open database licen[sc]e
odbl: odbl
odc-by: open data commons attribution licen[sc]e
odc-by: odc by
ofl: (sil )?open font licen[sc]e
ogl: open government licen[sc]e
openldap: openldap public licen[sc]e
openrail: openrail
openssl: openssl licen[sc]e
opl: open publication licen[sc]e
osl: open software licen[sc]e
pddl: public domain dedication and licen[sc]e
php: php licen[sc]e
postgresql: postgresql licen[sc]e
proprietary: proprietary and confidential
proprietary: confidential and proprietary
proprietary: unauthori[sz]ed (copying|reproduction|distribution) ([^ ]+ ){0,8}is strictly prohibited
proprietary: no part of this (publication|book|document|work) may be reproduced
proprietary: may not be published broadcast rewritten or redistributed
proprietary: end user licen[sc]e agreement
psf: python software foundation licen[sc]e
public-domain: (released|dedicated|placed) (in|into|to) the public domain
public-domain: this (work|file|code|software|text|image) is in the public domain
qpl: q public licen[sc]e
rpl: reciprocal public licen[sc]e
ruby: under the ruby licen[sc]e
sleepycat: sleepycat licen[sc]e
sspl: server side public licen[sc]e
unlicense: (the|identifier) unlicense
upl: universal permissive licen[sc]e
vim: vim licen[sc]e
w3c: w3c (software|document) (and document )?(notice and )?licen[sc]e
wtfpl: wtfpl
x11: x11 licen[sc]e
zlib: zlib (libpng )?licen[sc]e
zpl: zope public licen[sc]e
"""


def build_signature(
    label: str, pattern: str, priority: int, confidence: float
) -> Signature:
    """Build a signature, deriving its prefilter keyword from the pattern."""
    pattern = pattern.replace("<v>", "(version |ver |v |v)?")
    # Strip optional groups that include their separating space; adjacent words remain whole.
    required = re.sub(r"\(([^()]* | [^()]*)\)\?", "", pattern)
    words = [
        word for word in re.sub(r"\([^()]*\)", "?", required).split() if word.isalnum()
    ]
    if not words:
        raise ValueError(f"no word is certain to occur in a match of {pattern!r}")
    keyword = max(
        words, key=lambda word: (word not in ("by", "the", "under"), len(word))
    )
    return Signature(label, pattern, keyword.encode(), priority, confidence)


def _table(text: str, priority: int, confidence: float) -> list[Signature]:
    rows = (line.split(": ") for line in text.strip().splitlines())
    return [
        build_signature(label, pattern, priority, confidence) for label, pattern in rows
    ]


SIGNATURES = (
    *_table(_LICENSE_TEXT_PATTERNS, priority=4, confidence=0.95),
    *_table(_URL_PATTERNS, priority=3, confidence=0.9),
    *_table(_EXACT_NAME_PATTERNS, priority=2, confidence=0.85),
    *(
        build_signature(label, phrase, 1, 0.6)
        for phrase, label in FAMILY_PHRASES.items()
    ),
    *_table(_NAME_PATTERNS, priority=1, confidence=0.6),
)
