"""Regex signatures for detecting license notices.

Patterns match whole words against normalized text (lowercase words separated by single spaces), so "Apache-2.0"
becomes "apache 2 0". Each pattern marks one keyword in angle brackets, a word that must appear in every match.
"""

import re
from typing import NamedTuple


class Signature(NamedTuple):
    label: str | None
    keyword: str
    pattern: str
    confidence: float


# Shared regex fragments, referenced by their uppercase names in the patterns below.
_PATTERN_MACROS = {
    "LICENSE": "licen[cs]e",
    "GRANTED": "(?:licen[cs]ed|released|distributed|published|provided|available|offered|covered|shared)",
    "UNDER": "under (?:the terms (?:and conditions )?of )?(?:the |an? )?",
    "VERSION": "(?:version |ver |v ?)?",
    "GPLTAIL": "(?: gpl| lgpl| agpl)?(?: as published by the free software foundation)?(?: either)?",
    "CREATIVE": "creative <commons>(?: licen[cs]e)?",
    "NONCOMMERCIAL": "non ?commercial",
    "SHAREALIKE": "share ?alike",
    "NODERIVATIVES": "no ?deriv(?:s|atives|ative works)",
    "SPDX": "<spdx> license identifier",
}


def parse_signatures(table: str, confidence: float) -> list[Signature]:
    """Parse one signature per line: a label (``-`` for none) and a pattern with one keyword in angle brackets."""
    signatures = []
    for label, raw_pattern in (
        line.split(maxsplit=1) for line in table.strip().splitlines()
    ):
        pattern = re.sub(
            "|".join(_PATTERN_MACROS),
            lambda match: _PATTERN_MACROS[match[0]],
            raw_pattern,
        )
        (keyword,) = re.findall(r"<(\w+)>", pattern)
        pattern = pattern.replace(f"<{keyword}>", keyword)
        signatures.append(
            Signature(None if label == "-" else label, keyword, pattern, confidence)
        )
    return signatures


_BASE_PHRASES = """
mit       under the <mit> license
apache-2  <apache> license version 2
cc-by-nc  cc by <nc>
"""

# Negations and known false positives.
_NEGATIVE_PATTERNS = """
-  (?:not|never|no longer) (?:GRANTED )?UNDER<mit>(?: LICENSE)?
-  (?:not|never|no longer) (?:GRANTED )?UNDER<apache>(?: LICENSE)?(?: VERSION[12](?: [01])?)?
-  (?:not|never|no longer) (?:GRANTED )?UNDER(?:gnu )?<gpl>(?: VERSION[123](?: 0)?)?(?: LICENSE)?
-  (?:not|never|no longer) (?:GRANTED )?UNDER(?:gnu )?<general> public LICENSE(?: VERSION[123](?: 0)?)?
-  (?:not|never|no longer) (?:GRANTED )?UNDER<bsd>(?: LICENSE)?
-  (?:not|never|no longer) (?:GRANTED )?UNDERCREATIVE
-  (?:is |are )?(?:not|never|no longer) (?:yet )?(?:(?:placed|released) )?in(?:to)? the public <domain>
-  public <domain> (?:name|names|registry|registrar|suffix)
-  (?:sent|copied|notified) (?:a |in |on )?<cc> by
-  (?:not|never) <proprietary>(?: (?:and|or) confidential| software)?
"""

# Machine-readable SPDX identifiers.
_SPDX_PATTERNS = """
mit-0         SPDX mit 0
mit           SPDX mit
apache-2      SPDX apache 2 0
apache-1.1    SPDX apache 1 1
agpl-3        SPDX agpl 3 0(?: only| or later)?
lgpl-3        SPDX lgpl 3 0(?: only| or later)?
lgpl-2.1      SPDX lgpl 2 1(?: only| or later)?
lgpl-2        SPDX lgpl 2 0(?: only| or later)?
gpl-3         SPDX gpl 3 0(?: only| or later)?
gpl-2         SPDX gpl 2 0(?: only| or later)?
bsd-4-clause  SPDX bsd 4 clause
bsd-3-clause  SPDX bsd 3 clause
bsd-2-clause  SPDX bsd 2 clause
0bsd          SPDX 0bsd
isc           SPDX isc
mpl-2         SPDX mpl 2 0
mpl-1.1       SPDX mpl 1 1
epl-2         SPDX epl 2 0
epl-1         SPDX epl 1 0
boost-1       SPDX bsl 1 0
busl-1.1      SPDX busl 1 1
zlib          SPDX zlib
artistic-2    SPDX artistic 2 0
unlicense     SPDX unlicense
"""

# Excerpts from the license texts.
_GRANT_PATTERNS = """
mit           permission is <hereby> granted free of charge to any person obtaining a copy of this software
boost-1       permission is <hereby> granted free of charge to any person or organization obtaining a copy
ofl           permission is <hereby> granted free of charge to any person obtaining a copy of the font software
isc           permission to use copy modify and (?:or )?distribute this software for any purpose with or without <fee>
hpnd          permission to use copy modify and distribute this software and its <documentation> for any purpose
bsd           <redistribution> and use in source and binary forms with or without modification are permitted
bsd-4-clause  all <advertising> materials mentioning features or use of this software must display
bsd-3-clause  neither the name of (?:[^ ]+ ){1,10}nor the names of its contributors may be used to <endorse>
apache-2      licensed to the <apache> software foundation asf under one or more contributor license agreements
apache-2      you may not use this file except in <compliance> with the license
mpl-2         this source code form is subject to the terms of the <mozilla> public license v 2 0
zlib          the origin of this software must not be <misrepresented>
unlicense     this is free and <unencumbered> software released into the public domain
beerware      you can buy me a <beer> in return
json          the software shall be used for good not <evil>
fsfap         copying and distribution of this file with or without modification are permitted in any <medium>
cc0           has <waived> all copyright and related or neighbou?ring rights
gfdl          with no <invariant> sections no front cover texts and no back cover texts
public-domain the author <disclaims> copyright to this source code
perl          under the same terms as <perl>(?: 5)? itself
"""

# License URLs.
_URL_PATTERNS = """
cc-by-nc-nd   <creativecommons> org licenses by (?:nc nd|nd nc)
cc-by-nc-sa   <creativecommons> org licenses by nc sa
cc-by-nc      <creativecommons> org licenses by nc
cc-by-nd      <creativecommons> org licenses by nd
cc-by-sa      <creativecommons> org licenses by sa
cc-by         <creativecommons> org licenses by
cc0           <creativecommons> org publicdomain zero
public-domain <creativecommons> org publicdomain mark
apache-2      <apache> org licenses license 2 0
agpl-3        <gnu> org licenses agpl
lgpl-2.1      <gnu> org licenses (?:old licenses )?lgpl 2 1
lgpl-3        <gnu> org licenses lgpl
gpl-2         <gnu> org licenses (?:old licenses )?gpl 2 0
gpl-3         <gnu> org licenses gpl
gfdl          <gnu> org (?:licenses|copyleft) fdl
mit           <opensource> org licenses? mit
bsd-3-clause  <opensource> org licenses? bsd 3 clause
bsd-2-clause  <opensource> org licenses? bsd 2 clause
isc           <opensource> org licenses? isc
mpl-2         <mozilla> org (?:en us )?mpl 2 0
epl-2         <eclipse> org legal epl (?:2 0|v20)
epl-1         <eclipse> org legal epl v10
boost-1       <boost> org license 1 0 txt
odbl          <opendatacommons> org licenses odbl
odc-by        <opendatacommons> org licenses by
pddl          <opendatacommons> org licenses pddl
ofl           scripts <sil> org ofl
ogl-uk        <nationalarchives> gov uk doc open government licence
unlicense     <unlicense> org
"""

# Names that identify a specific license.
_NAME_PATTERNS = """
cc-by-nc-nd   CREATIVE attribution NONCOMMERCIAL NODERIVATIVES
cc-by-nc-sa   CREATIVE attribution NONCOMMERCIAL SHAREALIKE
cc-by-nc      CREATIVE attribution NONCOMMERCIAL
cc-by-nd      CREATIVE attribution NODERIVATIVES
cc-by-sa      CREATIVE attribution SHAREALIKE
cc-by         CREATIVE (?:attribution|namensnennung|atribución|reconocimiento)
cc0           CREATIVE (?:zero|cc0|public domain dedication)
cc-by-nc-nd   (?:creative commons )?<namensnennung> nicht ?kommerziell keine ?bearbeitung(?:en)?
cc-by-nc-sa   (?:creative commons )?<namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc      (?:creative commons )?<namensnennung> nicht ?kommerziell
cc-by-nd      (?:creative commons )?<namensnennung> keine ?bearbeitung(?:en)?
cc-by-sa      (?:creative commons )?<namensnennung> weitergabe unter gleichen bedingungen
cc-by-nc-nd   (?:creative commons )?<attribution> pas d[ ’]utilisation commerciale pas de modification
cc-by-nc-sa   (?:creative commons )?<attribution> pas d[ ’]utilisation commerciale partage dans les mêmes conditions
cc-by-nc      (?:creative commons )?<attribution> pas d[ ’]utilisation commerciale
cc-by-nd      (?:creative commons )?<attribution> pas de modification
cc-by-sa      (?:creative commons )?<attribution> partage dans les mêmes conditions
cc-by-nc-nd   (?:creative commons )?<atribución> no ?comercial sin ?(?:obra ?)?derivadas?
cc-by-nc-sa   (?:creative commons )?<atribución> no ?comercial compartir ?igual
cc-by-nc      (?:creative commons )?<atribución> no ?comercial
cc-by-nd      (?:creative commons )?<atribución> sin ?(?:obra ?)?derivadas?
cc-by-sa      (?:creative commons )?<atribución> compartir ?igual
cc-by-nc-nd   <cc> by nc nd
cc-by-nc-sa   <cc> by nc sa
cc-by-nc      <cc> by nc
cc-by-nd      <cc> by nd
cc-by-sa      <cc> by sa
cc-by         <cc> by [1-4] [05]
cc0           <cc0>(?: 1 0)?(?: universal)?
agpl-3        (?:gnu )?<affero> (?:general public LICENSE|gpl)GPLTAIL VERSION3(?: 0)?
lgpl-3        (?:gnu )?<lesser> general public LICENSEGPLTAIL VERSION3(?: 0)?
lgpl-2.1      (?:gnu )?<lesser> general public LICENSEGPLTAIL VERSION2 1
lgpl-2        (?:gnu )?<library> general public LICENSEGPLTAIL VERSION2(?: 0)?
gpl-3         (?:gnu )?<general> public LICENSEGPLTAIL VERSION3(?: 0)?
gpl-2         (?:gnu )?<general> public LICENSEGPLTAIL VERSION2(?: 0)?
gpl-1         (?:gnu )?<general> public LICENSEGPLTAIL VERSION1(?: 0)?
gpl-3         version 3 of the <gnu> general public LICENSE
gpl-2         version 2 of the <gnu> general public LICENSE
agpl-3        (?:gnu )?<agpl> VERSION3(?: 0)?
agpl-3        (?:gnu )?<agplv3>
lgpl-3        (?:gnu )?<lgpl> VERSION3(?: 0)?
lgpl-3        (?:gnu )?<lgplv3>
lgpl-2.1      (?:gnu )?<lgpl> VERSION2 1
lgpl-2.1      (?:gnu )?<lgplv2> 1
gpl-3         (?:gnu )?<gpl> VERSION3(?: 0)?
gpl-3         (?:gnu )?<gplv3>
gpl-2         (?:gnu )?<gpl> VERSION2(?: 0)?
gpl-2         (?:gnu )?<gplv2>
gfdl          <gnu> free documentation LICENSE
apache-2      <apache> (?:software )?LICENSE VERSION2(?: 0)?
apache-2      <apache> VERSION2(?: 0)? LICENSE
apache-2      (?:licence|licencia) <apache> (?:version |versión )?2 0
apache-2      <apache> lizenz VERSION2 0
apache-1.1    <apache> (?:software )?LICENSE VERSION1 1
mit-0         <mit> no attribution
mit           GRANTED UNDER<mit>(?: x11| expat)? LICENSE
mit           unter der <mit> lizenz
mit           (?:sous (?:la )?licence|bajo (?:la )?licencia) <mit>
mit           <expat> LICENSE
x11           <x11> LICENSE
bsd-4-clause  (?:(?:4|four) clause|original) <bsd>(?: LICENSE)?
bsd-3-clause  (?:(?:3|three) clause|new|modified|revised) <bsd>(?: LICENSE)?
bsd-2-clause  (?:(?:2|two) clause|simplified) <bsd>(?: LICENSE)?
0bsd          (?:0|zero) clause <bsd>(?: LICENSE)?
bsd-4-clause  <bsd> (?:4|four) clause
bsd-3-clause  <bsd> (?:3|three) clause
bsd-2-clause  <bsd> (?:2|two) clause
0bsd          <bsd> (?:0|zero) clause
bsd-2-clause  <freebsd> LICENSE
isc           <isc> LICENSE
mpl-2         <mozilla> public LICENSE VERSION2(?: 0)?
mpl-1.1       <mozilla> public LICENSE VERSION1 1
mpl-2         <mpl> VERSION2(?: 0)?
mpl-1.1       <mpl> VERSION1 1
epl-2         <eclipse> public LICENSE VERSION2(?: 0)?
epl-1         <eclipse> public LICENSE VERSION1(?: 0)?
bsd-3-clause  <eclipse> distribution LICENSE
cddl          common development and <distribution> LICENSE
cddl          <cddl> VERSION1 [01]
cpl           <common> public LICENSE
cpal          common public <attribution> LICENSE
eupl          european <union> public LICENSE
eupl          <eupl> VERSION1 [012]
cecill        (?:LICENSE )?<cecill>(?: [bc]| VERSION[12](?: [01])?)?
artistic-2    <artistic> LICENSE VERSION2(?: 0)?
artistic-1    <artistic> LICENSE VERSION1(?: 0)?
boost-1       <boost> software LICENSE
zlib          <zlib>(?: libpng)? LICENSE
psf           <python> software foundation LICENSE
php           <php> LICENSE VERSION3
ruby          <ruby> (?:s )?LICENSE
postgresql    <postgresql> LICENSE
openssl       <openssl> LICENSE
ncsa          (?:university of illinois )?<ncsa> open source LICENSE
afl           <academic> free LICENSE
osl           open <software> LICENSE
ecl           <educational> community LICENSE
upl           universal <permissive> LICENSE
ms-pl         <microsoft> public LICENSE
ms-rl         microsoft <reciprocal> LICENSE
apsl          <apple> public source LICENSE
lppl          <latex> project public LICENSE
zpl           <zope> public LICENSE
mulan         <mulan> (?:permissive software LICENSE|psl)
blue-oak      blue <oak> model LICENSE
w3c           <w3c> (?:software|document) (?:and document )?(?:notice and )?LICENSE
unicode       <unicode> (?:inc )?LICENSE(?: agreement| v3)?
ofl           (?:sil )?open <font> LICENSE
wtfpl         <wtfpl>
beerware      <beerware>(?: LICENSE)?
unlicense     the <unlicense>
odbl          (?:open data commons )?open <database> LICENSE
odbl          <odbl>
odc-by        open data <commons> attribution LICENSE
pddl          public domain <dedication> and LICENSE
cdla-permissive community data LICENSE agreement <permissive>
cdla-sharing  community data LICENSE agreement <sharing>
ogl-canada    open <government> LICENSE canada
ogl-uk        open <government> LICENSE
etalab        licence <ouverte>
dl-de         <datenlizenz> deutschland
free-art      free <art> LICENSE
free-art      licence art <libre>
openrail      (?:creativeml |bigscience |bigcode )?<openrail>(?: m)?
sspl          <server> side public LICENSE
busl-1.1      <business> source LICENSE
elastic-2     <elastic> LICENSE VERSION2(?: 0)?
fsl           <functional> source LICENSE
polyform-nc   <polyform> NONCOMMERCIAL
commons-clause <commons> clause(?: LICENSE)?
hippocratic   <hippocratic> LICENSE
"""

# Statements that reserve or waive rights.
_STATEMENT_PATTERNS = """
all-rights-reserved  all rights <reserved>
all-rights-reserved  alle rechte <vorbehalten>
all-rights-reserved  tous (?:les )?<droits> (?:sont )?r[ée]serv[ée]s
all-rights-reserved  todos los derechos <reservados>
all-rights-reserved  <reservados> todos los derechos
all-rights-reserved  todos os direitos <reservados>
all-rights-reserved  tutti i diritti (?:sono )?<riservati>
all-rights-reserved  alle rechten <voorbehouden>
proprietary   <proprietary> and confidential
proprietary   confidential and <proprietary>
proprietary   no part of this (?:[^ ]+ ){1,3}may be <reproduced>
proprietary   may not be (?:[^ ]+ ){0,4}<redistributed>
proprietary   unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:[^ ]+ ){0,8}<prohibited>
proprietary   without (?:the )?(?:prior |express ){1,2}<written> (?:permission|consent)
proprietary   end user LICENSE <agreement>
proprietary   <nachdruck> (?:[^ ]+ ){0,4}(?:verboten|nur mit genehmigung)
proprietary   reproduction (?:[^ ]+ ){0,4}<interdite>
proprietary   <prohibida> (?:su|la) reproducción
non-commercial for (?:personal (?:and )?)?non <commercial> (?:use|purposes) only
non-commercial not for <commercial> use
non-commercial for (?:academic|research|educational) <purposes> only
no-training   text and data <mining> (?:[^ ]+ ){0,6}(?:reserved|prohibited)
no-training   not be used (?:[^ ]+ ){0,4}<training> (?:of )?(?:ai|artificial intelligence|machine learning)
public-domain (?:released|placed|dedicated) (?:in|into|to) the public <domain>
public-domain (?:is|are) in the public <domain>
public-domain no known <copyright> restrictions
public-domain (?:ist|sind) <gemeinfrei>
public-domain dans le <domaine> public
public-domain (?:de|en el) <dominio> público
"""

# Mentions of a license family that do not specify the version or terms.
_FAMILY_PATTERNS = """
agpl          (?:gnu )?<affero> general public LICENSE
lgpl          (?:gnu )?<lesser> general public LICENSE
gpl           (?:gnu )?<general> public LICENSE
agpl          UNDER(?:gnu )?<agpl>
lgpl          UNDER(?:gnu )?<lgpl>
gpl           UNDER(?:gnu )?<gpl>
gpl           licence publique générale <gnu>
gpl           licencia pública general (?:de )?<gnu>
gfdl          <gfdl>
apache        <apache> (?:software )?LICENSE
mit           <mit> (?:style )?licen[cs]ed?
bsd           <bsd> (?:style |like )?licen[cs]ed?
mpl           <mozilla> public LICENSE
epl           <eclipse> public LICENSE
cc-by         <cc> by
cc            CREATIVE
cc            some rights <reserved>
proprietary   <proprietary> (?:software|LICENSE)
"""

BASE_PHRASES = tuple(parse_signatures(_BASE_PHRASES, 0.8))

# Highest priority first. Each group's confidence reflects how strongly a match indicates that the license applies.
SIGNATURES = (
    *parse_signatures(_NEGATIVE_PATTERNS, 0.0),
    *parse_signatures(_SPDX_PATTERNS, 1.0),
    *parse_signatures(_GRANT_PATTERNS, 0.95),
    *parse_signatures(_URL_PATTERNS, 0.9),
    *parse_signatures(_NAME_PATTERNS, 0.85),
    *parse_signatures(_STATEMENT_PATTERNS, 0.7),
    *parse_signatures(_FAMILY_PATTERNS, 0.5),
)
