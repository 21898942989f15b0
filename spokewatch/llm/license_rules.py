"""Signature rules for licence detection, in descending order of priority.

Patterns match normalised text: lower-case words with single spaces and no punctuation, so "GPL-2.0"
becomes "gpl 2 0". Each line defines a label, a keyword that every match contains, and the pattern.
Labels follow SPDX identifiers where available.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. ``pattern`` is evaluated only on texts containing the word ``keyword``."""

    label: str
    keyword: str
    pattern: str
    confidence: float


# Regex fragments shared across patterns.
_PATTERN_MACROS = {
    "{license}": "licen[cs]e",
    "{v}": "(?:version |ver |v ?)?",
    "{few}": "(?: [^ ]+){0,6}?",
    "{later}": "(?: of the licen[cs]e)? or (?:at your option )?(?:any )?later(?: version)?",
    "{nc}": "non ?commercial",
    "{nd}": "no ?deriv(?:atives|ative works|s)",
    "{sa}": "share ?alike",
}


def _parse_rules(confidence: float, lines: str) -> tuple[Rule, ...]:
    for macro, expansion in _PATTERN_MACROS.items():
        lines = lines.replace(macro, expansion)
    return tuple(
        Rule(*line.split(maxsplit=2), confidence) for line in lines.strip().splitlines()
    )


# Machine-readable SPDX tags.
_SPDX_RULES = _parse_rules(
    1.0,
    """
    0bsd            spdx    spdx license identifier 0bsd
    agpl-3.0        spdx    spdx license identifier agpl 3 0(?: only| or later)?
    apache-2.0      spdx    spdx license identifier apache 2 0
    artistic-2.0    spdx    spdx license identifier artistic 2 0
    bsd-2-clause    spdx    spdx license identifier bsd 2 clause
    bsd-3-clause    spdx    spdx license identifier bsd 3 clause
    bsd-4-clause    spdx    spdx license identifier bsd 4 clause
    bsl-1.0         spdx    spdx license identifier bsl 1 0
    busl-1.1        spdx    spdx license identifier busl 1 1
    cc0-1.0         spdx    spdx license identifier cc0 1 0
    epl-2.0         spdx    spdx license identifier epl 2 0
    gpl-2.0+        spdx    spdx license identifier gpl 2 0 or later
    gpl-2.0         spdx    spdx license identifier gpl 2 0(?: only)?
    gpl-3.0+        spdx    spdx license identifier gpl 3 0 or later
    gpl-3.0         spdx    spdx license identifier gpl 3 0(?: only)?
    isc             spdx    spdx license identifier isc
    lgpl-2.1        spdx    spdx license identifier lgpl 2 1(?: only| or later)?
    lgpl-3.0        spdx    spdx license identifier lgpl 3 0(?: only| or later)?
    mit-0           spdx    spdx license identifier mit 0
    mit             spdx    spdx license identifier mit
    mpl-2.0         spdx    spdx license identifier mpl 2 0
    unlicense       spdx    spdx license identifier unlicense
    zlib            spdx    spdx license identifier zlib
    """,
)

# Excerpts from licence texts and standard notices.
_LICENSE_TEXT_RULES = _parse_rules(
    0.98,
    """
    agpl-3.0     affero          affero general public {license} as published by{few} version 3
    lgpl-2.0     library         library general public {license} as published by{few} version 2
    lgpl-2.1     lesser          lesser general public {license} as published by{few} version 2 1
    lgpl-3.0     lesser          lesser general public {license} as published by{few} version 3
    gpl-2.0+     gnu             gnu general public {license} as published by{few} version 2{later}
    gpl-3.0+     gnu             gnu general public {license} as published by{few} version 3{later}
    gpl-2.0      gnu             gnu general public {license} as published by{few} version 2
    gpl-3.0      gnu             gnu general public {license} as published by{few} version 3
    gfdl         invariant       with no invariant sections (?:with )?no front cover texts
    apache-2.0   asf             licensed to the apache software foundation asf under one or more
    mit          hereby          permission is hereby granted free of charge to any person obtaining
    bsl-1.0      hereby          hereby granted free of charge to any person or organization
    isc          hereby          this software for any purpose with or without fee is hereby granted
    hpnd         hereby          its documentation for any purpose and without fee is hereby granted
    postgresql   hereby          without fee and without a written agreement is hereby granted
    bsd-4-clause advertising     all advertising materials mentioning features or use of this
    bsd-3-clause endorse         may (?:not )?be used to endorse or promote products derived from
    bsd          redistribution  redistribution and use in source and binary forms with or without
    zlib         misrepresented  the origin of this software must not be misrepresented
    unlicense    unencumbered    free and unencumbered software released into the public domain
    mpl-2.0      mpl             if a copy of the mpl was not distributed with this file
    json         evil            the software shall be used for good not evil
    beerware     beer            you can buy me a beer in return
    fsfap        royalty         permitted in any medium without royalty provided the copyright
    blessing     blessing        in place of a legal notice here is a blessing
    openssl      openssl         includes software developed by the openssl project
    ofl-1.1      font            neither the font software nor any of its individual components
    cc0-1.0      waived          waived all copyright and related or neighbou?ring rights
    blueoak-1.0  permission      gives everyone as much permission to work with this software as
    """,
)

# Licence URLs.
_URL_RULES = _parse_rules(
    0.95,
    """
    cc-by-nc-nd  creativecommons   creativecommons org licenses by (?:nc nd|nd nc)
    cc-by-nc-sa  creativecommons   creativecommons org licenses by nc sa
    cc-by-nc     creativecommons   creativecommons org licenses by nc
    cc-by-nd     creativecommons   creativecommons org licenses by nd
    cc-by-sa     creativecommons   creativecommons org licenses by sa
    cc-by        creativecommons   creativecommons org licenses by
    cc0-1.0      creativecommons   creativecommons org publicdomain zero
    cc-pdm-1.0   creativecommons   creativecommons org publicdomain mark
    apache-2.0   apache            apache org licenses license 2 0
    agpl         gnu               gnu org licenses agpl
    gfdl         gnu               gnu org (?:licenses|copyleft) fdl
    gpl          gnu               gnu org (?:licenses|copyleft)(?: old licenses)? gpl
    lgpl         gnu               gnu org (?:licenses|copyleft)(?: old licenses)? (?:lgpl|lesser)
    bsd-2-clause opensource        opensource org licenses? bsd 2 clause
    bsd-3-clause opensource        opensource org licenses? bsd 3 clause
    isc          opensource        opensource org licenses? isc
    mit          opensource        opensource org licenses? mit
    bsl-1.0      boost             boost org license 1 0
    epl-1.0      eclipse           eclipse org legal epl v10
    epl-2.0      eclipse           eclipse org legal epl (?:2 0|v20)
    mpl-2.0      mozilla           mozilla org (?:en us )?mpl 2 0
    odbl-1.0     opendatacommons   opendatacommons org licenses odbl
    odc-by-1.0   opendatacommons   opendatacommons org licenses by
    pddl-1.0     opendatacommons   opendatacommons org licenses pddl
    ofl-1.1      sil               scripts sil org ofl
    ogl-uk       nationalarchives  nationalarchives gov uk doc open government licence
    unlicense    unlicense         unlicense org
    """,
)

# Full licence names.
_NAME_RULES = _parse_rules(
    0.9,
    """
    agpl-3.0      affero        (?:gnu )?affero (?:general public {license}|gpl) {v}3(?: 0)?
    agpl          affero        (?:gnu )?affero (?:general public {license}|gpl)
    lgpl-2.1      lesser        (?:gnu )?lesser (?:general public {license}|gpl) {v}2 1
    lgpl-3.0      lesser        (?:gnu )?lesser (?:general public {license}|gpl) {v}3(?: 0)?
    lgpl          lesser        (?:gnu )?lesser (?:general public {license}|gpl)
    lgpl-2.0      library       (?:gnu )?library general public {license}(?: {v}2(?: 0)?)?
    gpl-2.0+      gnu           gnu general public {license} {v}2(?: 0)?{later}
    gpl-3.0+      gnu           gnu general public {license} {v}3(?: 0)?{later}
    gpl-1.0       general       (?:gnu )?general public {license} (?:gpl )?{v}1(?: 0)?
    gpl-2.0       general       (?:gnu )?general public {license} (?:gpl )?{v}2(?: 0)?
    gpl-3.0       general       (?:gnu )?general public {license} (?:gpl )?{v}3(?: 0)?
    gpl-2.0       gnu           version 2 of the gnu general public {license}
    gpl-3.0       gnu           version 3 of the gnu general public {license}
    gpl           gnu           gnu (?:general )?public {license}
    gfdl-1.2      gnu           gnu free documentation {license} {v}1 2
    gfdl-1.3      gnu           gnu free documentation {license} {v}1 3
    gfdl          gnu           gnu free documentation {license}
    apache-1.1    apache        apache (?:software )?{license} {v}1 1
    apache-2.0    apache        apache (?:software )?{license} {v}2(?: 0)?
    apache-2.0    apache        apache {v}2(?: 0)? {license}
    apache        apache        apache (?:software )?{license}
    mit-0         attribution   mit no attribution(?: {license})?
    mit           mit           mit (?:x11 |expat |style )?{license}d?
    mit           expat         expat {license}
    x11           x11           x11 {license}
    isc           isc           isc {license}d?
    0bsd          bsd           (?:bsd zero clause|zero clause bsd)(?: {license})?
    bsd-2-clause  bsd           (?:(?:2|two) clause|simplified) bsd(?: {license})?
    bsd-2-clause  freebsd       freebsd {license}
    bsd-3-clause  bsd           (?:3|three) clause bsd(?: {license})?
    bsd-3-clause  bsd           (?:new|modified|revised) bsd {license}
    bsd-4-clause  bsd           (?:(?:4|four) clause|original) bsd {license}
    bsd           bsd           bsd (?:style |like )?{license}d?
    mpl-1.1       mozilla       mozilla public {license} {v}1 1
    mpl-2.0       mozilla       mozilla public {license} {v}2(?: 0)?
    mpl           mozilla       mozilla public {license}
    npl           netscape      netscape public {license}
    epl-1.0       eclipse       eclipse public {license} {v}1(?: 0)?
    epl-2.0       eclipse       eclipse public {license} {v}2(?: 0)?
    epl           eclipse       eclipse public {license}
    bsd-3-clause  eclipse       eclipse distribution {license}
    cddl          distribution  common development and distribution {license}
    cpal-1.0      attribution   common public attribution {license}
    cpl-1.0       common        common public {license}
    eupl-1.1      european      european union public {license} (?:eupl )?{v}1 1
    eupl-1.2      european      european union public {license} (?:eupl )?{v}1 2
    eupl          european      european union public {license}
    artistic-2.0  artistic      artistic {license} {v}2(?: 0)?
    artistic-1.0  artistic      perl artistic {license}|artistic {license} {v}1(?: 0)?
    perl          perl          under the same terms as perl(?: 5)? itself
    bsl-1.0       boost         boost software {license}
    zlib          zlib          zlib (?:libpng )?{license}
    psf-2.0       python        python software foundation {license}
    php           php           php {license}
    ruby          ruby          ruby (?:s )?{license}
    postgresql    postgresql    postgresql {license}
    openssl       openssl       openssl {license}
    oldap         openldap      openldap public {license}
    ncsa          ncsa          ncsa open source {license}
    afl           academic      academic free {license}
    osl           software      open software {license}
    ecl           educational   educational community {license}
    upl-1.0       permissive    universal permissive {license}
    lppl          latex         latex project public {license}
    ms-pl         microsoft     microsoft public {license}
    ms-rl         microsoft     microsoft reciprocal {license}
    apsl          apple         apple public source {license}
    ipl-1.0       ibm           ibm public {license}
    zpl           zope          zope public {license}
    w3c           w3c           w3c (?:software|document) (?:notice and |and document )?{license}
    unicode       unicode       unicode (?:inc |data files )?{license}
    mulanpsl      mulan         mulan (?:permissive software {license}|psl)
    blueoak-1.0   oak           blue oak model {license}
    ofl-1.1       font          (?:sil )?open font {license}
    cern-ohl      cern          cern (?:open hardware {license}|ohl)
    busl-1.1      business      business source {license}
    sspl-1.0      server        server side public {license}
    elastic-2.0   elastic       elastic {license}
    commons-clause commons      commons clause
    polyform-nc   polyform      polyform {nc}
    hippocratic   hippocratic   hippocratic {license}
    cc-by-nc-nd   attribution   (?:creative commons )?attribution {nc} {nd}
    cc-by-nc-sa   attribution   (?:creative commons )?attribution {nc} {sa}
    cc-by-nc      attribution   (?:creative commons )?attribution {nc}
    cc-by-nd      attribution   (?:creative commons )?attribution {nd}
    cc-by-sa      attribution   (?:creative commons )?attribution {sa}
    cc-by         attribution   creative commons attribution
    cc0-1.0       commons       creative commons (?:zero|cc0|public domain dedication)
    cc-pdm-1.0    domain        public domain mark
    odbl-1.0      database      open database {license}
    odc-by-1.0    commons       open data commons attribution {license}
    pddl-1.0      dedication    public domain dedication (?:and )?{license}
    cdla-permissive permissive  community data {license} agreement permissive
    cdla-sharing  sharing       community data {license} agreement sharing
    ogl-canada    canada        open government {license} canada
    ogl-uk        government    open government {license}
    opl           publication   open publication {license}
    lal           art           free art {license}|licence art libre
    etalab        ouverte       licence ouverte
    dl-de         datenlizenz   datenlizenz deutschland
    """,
)

# Licence names in French, German and Spanish.
_TRANSLATION_RULES = _parse_rules(
    0.85,
    """
    cc-by-nc-nd  commerciale     attribution pas d.utilisation commerciale pas de modification
    cc-by-nc-sa  commerciale     attribution pas d.utilisation commerciale partage dans les mêmes
    cc-by-nc     commerciale     attribution pas d.utilisation commerciale
    cc-by-nd     modification    attribution pas de modification
    cc-by-sa     partage         attribution partage (?:dans les mêmes conditions|à l.identique)
    cc-by-nc-nd  namensnennung   namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?
    cc-by-nc-sa  namensnennung   namensnennung nicht ?kommerziell weitergabe unter gleichen
    cc-by-nc     namensnennung   namensnennung nicht ?kommerziell
    cc-by-nd     namensnennung   namensnennung keine ?bearbeitung(?:en)?
    cc-by-sa     namensnennung   namensnennung weitergabe unter gleichen bedingungen
    cc-by        namensnennung   creative commons namensnennung
    cc-by-nc-nd  nocomercial     (?:atribución|reconocimiento) nocomercial sin ?(?:obra)?derivadas?
    cc-by-nc-sa  nocomercial     (?:atribución|reconocimiento) nocomercial compartir ?igual
    cc-by-nc     nocomercial     (?:atribución|reconocimiento) nocomercial
    cc-by-sa     compartirigual  (?:atribución|reconocimiento) compartirigual
    cc-by        commons         creative commons (?:atribución|reconocimiento)
    gpl          publique        licence publique générale(?: gnu)?
    gpl          licencia        licencia pública general(?: de gnu)?
    """,
)

# Abbreviations.
_ABBREVIATION_RULES = _parse_rules(
    0.8,
    """
    cc-by-nc-nd   cc        cc by nc nd
    cc-by-nc-sa   cc        cc by nc sa
    cc-by-nc      cc        cc by nc
    cc-by-nd      cc        cc by nd
    cc-by-sa      cc        cc by sa
    cc-by         cc        cc by [1-4] [05]
    cc0-1.0       cc0       cc0(?: 1 0)?
    agpl-3.0      agpl      agpl {v}3(?: 0)?
    agpl-3.0      agplv3    agplv3
    lgpl-2.1      lgpl      lgpl {v}2 1
    lgpl-2.1      lgplv2    lgplv2 1
    lgpl-3.0      lgpl      lgpl {v}3(?: 0)?
    lgpl-3.0      lgplv3    lgplv3
    gpl-2.0+      gpl       gpl {v}2(?: 0)?{later}
    gpl-3.0+      gpl       gpl {v}3(?: 0)?{later}
    gpl-2.0+      gplv2     gplv2{later}
    gpl-3.0+      gplv3     gplv3{later}
    gpl-2.0       gpl       gpl {v}2(?: 0)?
    gpl-3.0       gpl       gpl {v}3(?: 0)?
    gpl-2.0       gplv2     gplv2
    gpl-3.0       gplv3     gplv3
    agpl          agpl      (?:gnu|under the) agpl|agpl {license}d?
    lgpl          lgpl      (?:gnu|under the) lgpl|lgpl {license}d?
    gpl           gpl       (?:gnu|under the) gpl|gpl {license}d?
    gfdl          gfdl      gfdl
    bsd-2-clause  bsd       bsd 2 clause
    bsd-3-clause  bsd       bsd 3 clause
    apache-2.0    apache    (?:{license}|under) apache {v}2(?: 0)?
    mit           mit       (?:{license}|{license}d under|released under) mit
    mpl-1.1       mpl       mpl {v}1 1
    mpl-2.0       mpl       mpl {v}2 0
    epl-1.0       epl       epl {v}1 0
    epl-2.0       epl       epl {v}2 0
    cddl          cddl      cddl {v}1 [01]
    eupl          eupl      eupl
    cecill-b      cecill    cecill b
    cecill-c      cecill    cecill c
    cecill        cecill    cecill
    odbl-1.0      odbl      odbl
    openrail      openrail  (?:creativeml |bigscience )?openrail
    unlicense     unlicense the unlicense
    wtfpl         wtfpl     wtfpl
    """,
)

# Generic phrases that every scan reports, even when they occur inside a more specific match.
BASE_RULES = _parse_rules(
    0.6,
    """
    cc-by     cc        cc by
    gpl       license   general public license
    reserved  reserved  all rights reserved
    """,
)

# Rights notices and waivers that don't name a specific licence.
_NOTICE_RULES = _parse_rules(
    0.5,
    """
    reserved        réservés      tous droits réservés
    reserved        vorbehalten   alle rechte vorbehalten
    reserved        reservados    todos (?:los derechos|os direitos) reservados
    reserved        riservati     tutti i diritti (?:sono )?riservati
    reserved        voorbehouden  alle rechten voorbehouden
    proprietary     confidential  proprietary and confidential|confidential and proprietary
    proprietary     prohibited    unauthori[sz]ed (?:copying|reproduction|use){few} prohibited
    proprietary     reproduced    no part of this{few} may be reproduced
    proprietary     redistributed may not be published broadcast rewritten or redistributed
    eula            agreement     end user {license} agreement
    non-commercial  commercial    for (?:personal )?non commercial (?:use|purposes) only
    research-only   research      for (?:academic )?research (?:use|purposes) only
    no-mining       mining        text and data mining{few} (?:prohibited|reserved|not permitted)
    no-training     train         not be used to train (?:any )?(?:ai|machine learning)
    crown-copyright crown         crown copyright
    public-domain   domain        (?:released|placed|dedicated) (?:in|to|into) the public domain
    public-domain   domain        this (?:work|file|code|image|software) is in the public domain
    cc              commons       creative commons {license}
    cc              reserved      some rights reserved
    copyright       copyright     copyright (?:c |© )?(?:19|20)[0-9]{2}
    """,
)

RULES = (
    *_SPDX_RULES,
    *_LICENSE_TEXT_RULES,
    *_URL_RULES,
    *_NAME_RULES,
    *_TRANSLATION_RULES,
    *_ABBREVIATION_RULES,
    *BASE_RULES,
    *_NOTICE_RULES,
)
