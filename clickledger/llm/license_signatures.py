"""Regex signatures for detecting license names and quoted license text.

Patterns are Java regexes over a text's words, joined by single spaces: "GPL-2.0+" is matched as
"gpl 2 0". In the tables below, each pattern's keyword is written in uppercase. The keyword is a
whole word that every match contains, chosen to be rare in ordinary prose.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

# Priorities, from a weak hint to verbatim license text.
HINT = 20
FAMILY = 50
NAME = 70
VERSION = 85
WORDING = 95


class Signature(NamedTuple):
    """A `pattern` that detects `label`, run only on texts containing the lowercase `keyword`."""

    label: str
    keyword: str
    pattern: str
    priority: int


def _parse_signatures(priority: int, table: str) -> Iterator[Signature]:
    """Parse one label and pattern per line, expanding `<v>` to an optional version prefix."""
    for line in table.strip().splitlines():
        label, pattern = line.split(maxsplit=1)
        (keyword,) = re.findall("[A-Z0-9]*[A-Z][A-Z0-9]*", pattern)
        pattern = pattern.lower().replace("<v>", "(?:version |ver |v ?)?")
        yield Signature(label, keyword.lower(), pattern, priority)


# Basic names of the four most common license families.
_BASE = """
gpl     GNU general public license
apache  APACHE license
cc-by   CC by
mit     MIT license
"""

_HINTS = """
unspecified   LICENSED under(?: the)?
unspecified   (?:released|distributed|published) under (?:a|an|the) (?:[^ ]+ ){0,4}LICENSE
unspecified   (?:released|distributed|published) under (?:a|an|the) (?:[^ ]+ ){0,4}LICENCE
unspecified   see (?:the )?(?:file )?LICENSE (?:file |txt |md )?for (?:more )?details
unspecified   see the (?:file COPYING|copying file)
unspecified   SPDX license identifier
dual          DUAL licen[cs](?:e|ed|ing)
copyright     COPYRIGHT (?:c |© ?)?(?:19|20)[0-9]{2}
copyleft      COPYLEFT
cc            creative COMMONS
"""

_FAMILIES = """
gpl           (?:gnu )?GPL
gpl           GNU (?:general )?public licen[cs]e
lgpl          (?:gnu )?LGPL
agpl          (?:gnu )?AGPL
gfdl          (?:gnu )?GFDL
apache        APACHE (?:software )?licen[cs]ed?
mit           MIT (?:style )?licen[cs]ed?
bsd           BSD (?:style |like )?licen[cs]ed?
mpl           MOZILLA public licen[cs]e
epl           ECLIPSE public licen[cs]e
cddl          CDDL
eupl          EUPL
artistic      (?:under the|perl) ARTISTIC licen[cs]e
cecill        CECILL
public-domain (?:is|are|placed|released|put) in(?:to)? the public DOMAIN
public-domain dedicated to the public DOMAIN
public-domain GEMEINFREI
public-domain (?:dans le|du) DOMAINE public
public-domain (?:en el|de) DOMINIO público
proprietary   all rights RESERVED
proprietary   alle rechte VORBEHALTEN
proprietary   tous DROITS réservés
proprietary   todos los derechos RESERVADOS
proprietary   todos os direitos RESERVADOS
proprietary   tutti i diritti (?:sono )?RISERVATI
proprietary   alle rechten VOORBEHOUDEN
proprietary   WSZELKIE prawa zastrzeżone
proprietary   URHEBERRECHTLICH geschützt
proprietary   (?:proprietary and CONFIDENTIAL|confidential and proprietary)
proprietary   unauthori[sz]ed (?:copying|reproduction|use) (?:[^ ]+ ){0,8}PROHIBITED
proprietary   no part of this (?:book|publication|work|document|site) may be REPRODUCED
proprietary   may not be (?:published|copied) broadcast REWRITTEN or redistributed
noncommercial for (?:personal (?:and )?)?non COMMERCIAL (?:use|purposes) only
noncommercial for (?:personal (?:and )?)?NONCOMMERCIAL (?:use|purposes) only
noncommercial for (?:academic|educational|research) PURPOSES only
"""

_NAMES = """
lgpl          (?:gnu )?LESSER general public licen[cs]e
lgpl          GNU library general public licen[cs]e
agpl          (?:gnu )?AFFERO (?:general public licen[cs]e|gpl)
gfdl          GNU free documentation licen[cs]e
gpl           licence publique générale GNU
gpl           licencia pública general (?:de )?GNU
mit           EXPAT licen[cs]e
mit           (?:licence|licencia|licenza) MIT
mit           MIT lizenz
mit-0         MIT (?:0|no attribution)
x11           X11 licen[cs]e
isc           ISC licen[cs]e
0bsd          0BSD
0bsd          (?:zero clause BSD|bsd zero clause)(?: licen[cs]e)?
bsd-2-clause  (?:BSD 2 clause|(?:2|two) clause bsd|simplified bsd)(?: licen[cs]e)?
bsd-2-clause  FREEBSD licen[cs]e
bsd-3-clause  (?:BSD 3 clause|(?:3|three) clause bsd)(?: licen[cs]e)?
bsd-3-clause  (?:new|modified|revised) BSD licen[cs]e
bsd-4-clause  (?:BSD 4 clause|(?:4|four) clause bsd|original bsd licen[cs]e)
cc-by         creative COMMONS attribution
cc-by         creative commons NAMENSNENNUNG
cc-by         creative COMMONS (?:atribución|reconocimiento|paternité|attribuzione)
cc-by-sa      CC by sa
cc-by-sa      (?:creative commons )?ATTRIBUTION share ?alike
cc-by-sa      (?:creative commons )?NAMENSNENNUNG weitergabe unter gleichen bedingungen
cc-by-sa      (?:creative commons )?ATTRIBUTION partage dans les mêmes conditions
cc-by-sa      (?:creative commons )?(?:atribución|reconocimiento) COMPARTIRIGUAL
cc-by-nd      CC by nd
cc-by-nd      (?:creative commons )?ATTRIBUTION no ?deriv(?:s|atives|ative works)
cc-by-nd      (?:creative commons )?NAMENSNENNUNG keine bearbeitung(?:en)?
cc-by-nc      CC by nc
cc-by-nc      (?:creative commons )?ATTRIBUTION non ?commercial
cc-by-nc      (?:creative commons )?NAMENSNENNUNG nicht ?kommerziell
cc-by-nc      (?:creative commons )?ATTRIBUTION pas d utilisation commerciale
cc-by-nc      (?:creative commons )?(?:atribución|reconocimiento) NOCOMERCIAL
cc-by-nc-sa   CC by nc sa
cc-by-nc-sa   (?:creative commons )?ATTRIBUTION non ?commercial share ?alike
cc-by-nc-nd   CC by nc nd
cc-by-nc-nd   (?:creative commons )?ATTRIBUTION non ?commercial no ?deriv(?:s|atives)
cc0           CC0(?: 1 0)?(?: universal)?
cc0           creative COMMONS (?:zero|public domain dedication)
public-domain public DOMAIN mark
unlicense     (?:the )?UNLICENSE
wtfpl         WTFPL
zlib          ZLIB (?:libpng )?licen[cs]e
libpng        LIBPNG licen[cs]e
boost         BOOST software licen[cs]e
python        PYTHON software foundation licen[cs]e
python        PSF licen[cs]e
php           PHP licen[cs]e
ruby          RUBY licen[cs]e
perl          under the same terms as PERL(?: 5)? itself
postgresql    POSTGRESQL licen[cs]e
openssl       OPENSSL licen[cs]e
openldap      OPENLDAP public licen[cs]e
curl          CURL licen[cs]e
vim           VIM licen[cs]e
icu           ICU licen[cs]e
unicode       UNICODE (?:inc )?licen[cs]e
w3c           W3C (?:software|document)(?: and document)?(?: notice and)? licen[cs]e
ncsa          (?:university of illinois )?NCSA open source licen[cs]e
afl           ACADEMIC free licen[cs]e
osl           open SOFTWARE licen[cs]e
ecl           EDUCATIONAL community licen[cs]e
cddl          common development and DISTRIBUTION licen[cs]e
cpl           common public LICENSE
cpal          common public ATTRIBUTION licen[cs]e
edl           ECLIPSE distribution licen[cs]e
eupl          EUROPEAN union public licen[cs]e
ipl           IBM public licen[cs]e
apsl          APPLE public source licen[cs]e
npl           NETSCAPE public licen[cs]e
ms-pl         MICROSOFT public licen[cs]e
ms-rl         microsoft RECIPROCAL licen[cs]e
rpl           RECIPROCAL public licen[cs]e
zpl           ZOPE public licen[cs]e
lppl          LATEX project public licen[cs]e
lppl          LPPL
ofl           (?:sil )?open FONT licen[cs]e
upl           universal PERMISSIVE licen[cs]e
sleepycat     SLEEPYCAT licen[cs]e
mulan         MULAN (?:permissive software licen[cs]e|psl)
blue-oak      blue OAK model licen[cs]e
beerware      (?:the )?BEERWARE
nasa          NASA open source agreement
cecill-b      CECILL b
cecill-c      CECILL c
odbl          open DATABASE licen[cs]e
odbl          ODBL
odc-by        open data COMMONS attribution licen[cs]e
odc-by        ODC by
pddl          public domain DEDICATION and licen[cs]e
cdla          community data licen[cs]e AGREEMENT
cdla          CDLA (?:permissive|sharing)
ogl           open GOVERNMENT licen[cs]e
etalab        licence OUVERTE
dl-de         DATENLIZENZ deutschland
free-art      licence art LIBRE
free-art      free art LICENSE
sspl          SERVER side public licen[cs]e
sspl          SSPL
busl          business source LICENSE
elastic       ELASTIC licen[cs]e
polyform      POLYFORM (?:noncommercial|shield|strict|perimeter|small business|free trial)
commons-clause COMMONS clause
hippocratic   HIPPOCRATIC licen[cs]e
openrail      (?:creativeml |bigscience )?OPENRAIL
eula          end user licen[cs]e AGREEMENT
"""

_VERSIONS = """
gpl-1.0       GNU general public licen[cs]e <v>1(?: 0)?
gpl-2.0       GNU general public licen[cs]e <v>2(?: 0)?
gpl-3.0       GNU general public licen[cs]e <v>3(?: 0)?
gpl-2.0       (?:gnu )?GPL <v>2(?: 0)?
gpl-3.0       (?:gnu )?GPL <v>3(?: 0)?
gpl-2.0       GPLV2
gpl-3.0       GPLV3
gpl-2.0       GNU general public licen[cs]e as published by (?:[^ ]+ ){4,5}version 2
gpl-3.0       GNU general public licen[cs]e as published by (?:[^ ]+ ){4,5}version 3
lgpl-2.0      GNU library general public licen[cs]e <v>2(?: 0)?
lgpl-2.1      (?:gnu )?LESSER general public licen[cs]e (?:as (?:[^ ]+ ){6,7})?<v>2 1
lgpl-3.0      (?:gnu )?LESSER general public licen[cs]e (?:as (?:[^ ]+ ){6,7})?<v>3(?: 0)?
lgpl-2.1      (?:gnu )?LGPL <v>2 1
lgpl-3.0      (?:gnu )?LGPL <v>3(?: 0)?
lgpl-2.1      LGPLV2 1
lgpl-3.0      LGPLV3
agpl-3.0      (?:gnu )?AFFERO general public licen[cs]e (?:as (?:[^ ]+ ){6,7})?<v>3(?: 0)?
agpl-3.0      (?:gnu )?AGPL <v>3(?: 0)?
agpl-3.0      AGPLV3
gfdl-1.2      GNU free documentation licen[cs]e <v>1 2
gfdl-1.3      GNU free documentation licen[cs]e <v>1 3
apache-1.1    APACHE (?:software )?licen[cs]e <v>1 1
apache-2.0    APACHE (?:software )?licen[cs]e <v>2(?: 0)?
apache-2.0    APACHE <v>2(?: 0)? licen[cs]ed?
apache-2.0    (?:licensed under|spdx license identifier|licen[cs]e) APACHE 2 0
apache-2.0    APACHE org licenses license 2 0
mit           SPDX license identifier mit(?! 0)
mit           OPENSOURCE org licenses? mit
isc           SPDX license identifier isc
mpl-1.1       MOZILLA public licen[cs]e <v>1 1
mpl-2.0       MOZILLA public licen[cs]e <v>2(?: 0)?
mpl-1.1       MPL <v>1 1
mpl-2.0       MPL <v>2(?: 0)?
epl-1.0       ECLIPSE public licen[cs]e <v>1(?: 0)?
epl-2.0       ECLIPSE public licen[cs]e <v>2(?: 0)?
epl-1.0       EPL <v>1 0
epl-2.0       EPL <v>2 0
cddl-1.0      CDDL <v>1 0
cddl-1.1      CDDL <v>1 1
eupl-1.1      EUPL <v>1 1
eupl-1.2      EUPL <v>1 2
artistic-1.0  (?:under the |perl )?ARTISTIC (?:licen[cs]e )?<v>1 0
artistic-2.0  (?:under the |perl )?ARTISTIC (?:licen[cs]e )?<v>2 0
cecill-2.1    CECILL <v>2 1
boost         BSL 1 0
busl          BUSL 1 1
ofl           OFL <v>1 1
afl           AFL <v>[23] [01]
osl           OSL <v>[23] [01]
cc-by         CC by [1-4] [05]
cc-by         CREATIVECOMMONS org licenses by [1-4] [05]
cc-by-sa      CREATIVECOMMONS org licenses by sa [1-4] [05]
cc-by-nd      CREATIVECOMMONS org licenses by nd [1-4] [05]
cc-by-nc      CREATIVECOMMONS org licenses by nc [1-4] [05]
cc-by-nc-sa   CREATIVECOMMONS org licenses by nc sa [1-4] [05]
cc-by-nc-nd   CREATIVECOMMONS org licenses by nc nd [1-4] [05]
cc0           CREATIVECOMMONS org publicdomain zero 1 0
public-domain CREATIVECOMMONS org publicdomain mark 1 0
"""

_WORDINGS = """
mit           permission is HEREBY granted free of charge to any person obtaining a copy of this
boost         permission is HEREBY granted free of charge to any person or organization obtaining
ofl           permission is HEREBY granted (?:[^ ]+ ){9}of the font software
isc           permission to use copy modify and or DISTRIBUTE this software for any purpose with
bsd           REDISTRIBUTION and use in source and binary forms with or without modification
bsd-3-clause  may be used to ENDORSE or promote products derived from this software
bsd-4-clause  all advertising materials MENTIONING features or use of this software
apache-2.0    licensed to the APACHE software foundation asf under one or more contributor
gpl           this program is free software you can REDISTRIBUTE (?:[^ ]+ ){10}gnu general
mpl-2.0       if a copy of the MPL was not distributed with this file
zlib          the origin of this software must not be MISREPRESENTED
unlicense     this is free and UNENCUMBERED software released into the public domain
cc0           has WAIVED all copyright and related or neighbou?ring rights
beerware      you can buy me a BEER in return
json          the software shall be used for good not EVIL
gfdl          with no INVARIANT sections (?:with )?no front cover texts
fsf-permissive are permitted in any medium without ROYALTY provided the copyright notice
classpath-exception (?:with|subject to) (?:the )?CLASSPATH exception
llvm-exception with LLVM exceptions?
gcc-exception GCC runtime library exception
us-government work of the (?:united states|u s) (?:federal )?GOVERNMENT
"""

BASE_SIGNATURES = tuple(_parse_signatures(FAMILY, _BASE))

SIGNATURES = (
    *BASE_SIGNATURES,
    *_parse_signatures(WORDING, _WORDINGS),
    *_parse_signatures(VERSION, _VERSIONS),
    *_parse_signatures(NAME, _NAMES),
    *_parse_signatures(FAMILY, _FAMILIES),
    *_parse_signatures(HINT, _HINTS),
)
