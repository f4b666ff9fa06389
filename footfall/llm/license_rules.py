"""Pattern rules for license detection.

Patterns are matched against lower-case words joined by single spaces, so ``GPL-2.0`` is normalised to ``gpl 2 0``. Each
pattern starts with a keyword, or a parenthesised alternation of keywords, and must end at a word boundary. The
``LICENSE`` macro matches both spellings of that word, and ``VERSION`` matches an optional version number prefix. Labels
use SPDX identifiers where available.
"""

import re
from itertools import product
from typing import NamedTuple

# Rule priorities, expressed as match confidence in percent.
HINT, NAME, VERSIONED, WORDING = 30, 60, 80, 95

_PATTERN_MACROS = {"LICENSE": "licen[cs]e", "VERSION": "(version |ver |v ?)?"}


class Rule(NamedTuple):
    """A license detection rule. Priority ties are broken by longest match, then by earliest rule."""

    label: str
    priority: int
    pattern: str

    def keywords(self) -> list[str]:
        """Return the words that a match can start with."""
        return re.match(r"\(?([\w|]+)", self.pattern)[1].split("|")

    def regex(self) -> str:
        """Return the pattern with macros expanded, anchored to the start of the input and the end of a word."""
        return (
            "^(?:"
            + re.sub(
                "|".join(_PATTERN_MACROS),
                lambda match: _PATTERN_MACROS[match[0]],
                self.pattern,
            )
            + ")(?= |$)"
        )


def _parse_rules(priority: int, table: str) -> list[Rule]:
    rows = (line.split(maxsplit=1) for line in table.strip().splitlines())
    return [Rule(label, priority, pattern) for label, pattern in rows]


# Unversioned names of the four most common license families. Every occurrence is counted, even if suppressed.
BASE_RULES = _parse_rules(
    NAME,
    """
    gpl     gnu general public license
    apache  apache license
    cc-by   cc by
    mit     mit license
    """,
)

_LICENSE_TEXT_PATTERNS = r"""
    mit               permission is hereby granted free of charge to any person obtaining a copy of this software
    bsl-1.0           permission is hereby granted free of charge to any person or organization obtaining a copy
    ofl-1.1           permission is hereby granted free of charge to any person obtaining a copy of the font software
    unicode           permission is hereby granted free of charge to any person obtaining a copy of (the unicode )?data
    ncsa              permission is hereby granted free of charge (\w+ ){10,20}to deal with the software without
    isc               permission to use copy modify and( or)? distribute this software (\w+ ){8}hereby granted provided
    0bsd              permission to use copy modify and( or)? distribute this software (\w+ ){8}hereby granted the
    postgresql        permission to use copy modify and distribute (\w+ ){8}without fee and without a written agreement
    hpnd              permission to use copy modify and distribute (\w+ ){8}and without fee is hereby granted
    hpnd-sell-variant permission to use copy modify distribute and sell this software and its documentation
    zlib              permission is granted to anyone to use this software for any purpose including commercial
    gfdl              permission is granted to copy distribute and or modify this document
    latex2e           permission is granted to make and distribute verbatim copies of this manual
    bsd               redistribution and use in source and binary forms with or without modifications? are permitted
    bsd-3-clause      neither the names? of (\S+ ){1,16}may be used to endorse or promote products
    bsd-4-clause      advertising materials mentioning features or use of this software must display
    bsd-3-clause-clear express or implied LICENSEs to any party s patent rights are granted
    fsfap             copying and distribution of this file with or without modification are permitted in any medium
    fsful             unlimited permission to copy (and or )?distribute( and modify)? it
    unlicense         unencumbered software released into the public domain
    cc0-1.0           waived all copyright and related or neighbou?ring rights
    apache-2.0        licensed to the apache software foundation asf under one or more contributor LICENSE agreements
    mpl-2.0           mpl was not distributed with this file
    json              software shall be used for good not evil
    beerware          buy me a beer in return
    blessing          disclaims copyright to this source code in place of a legal notice here is a blessing
    openssl           software developed by the openssl project for use in the openssl toolkit
    """

_VERSIONED_PATTERNS = r"""
    gpl-1.0           (gnu|general) (general )?public LICENSE( gpl)? VERSION1( 0)?
    gpl-2.0           (gnu|general) (general )?public LICENSE( gpl)? VERSION2( 0)?
    gpl-3.0           (gnu|general) (general )?public LICENSE( gpl)? VERSION3( 0)?
    gpl-2.0           gnu general public LICENSE as published by the free software foundation version 2
    gpl-3.0           gnu general public LICENSE as published by the free software foundation version 3
    gpl-2.0-or-later  gnu general public LICENSE (\w+ ){0,8}VERSION2( 0)? (\w+ ){0,3}or (at your option )?(any )?later
    gpl-3.0-or-later  gnu general public LICENSE (\w+ ){0,8}VERSION3( 0)? (\w+ ){0,3}or (at your option )?(any )?later
    gpl-1.0           gpl VERSION1( 0)?
    gpl-2.0           gpl VERSION2( 0)?( only)?
    gpl-3.0           gpl VERSION3( 0)?( only)?
    gpl-2.0-or-later  gpl VERSION2( 0)? or (any )?later
    gpl-3.0-or-later  gpl VERSION3( 0)? or (any )?later
    gpl-2.0           (gplv2|gpl2)
    gpl-3.0           (gplv3|gpl3)
    gpl-2.0-or-later  (gplv2|gpl2) or (any )?later
    gpl-3.0-or-later  (gplv3|gpl3) or (any )?later
    lgpl-2.0          library general public LICENSE( lgpl)? VERSION2( 0)?
    lgpl-2.0          lesser general public LICENSE( lgpl)? VERSION2( 0)?
    lgpl-2.1          lesser general public LICENSE( lgpl)? VERSION2 1
    lgpl-3.0          lesser general public LICENSE( lgpl)? VERSION3( 0)?
    lgpl-2.1-or-later lesser general public LICENSE (\w+ ){0,8}VERSION2 1 (\w+ ){0,3}or (at your option )?(any )?later
    lgpl-3.0-or-later lesser general public LICENSE (\w+ ){0,8}VERSION3 (\w+ ){0,3}or (at your option )?(any )?later
    lgpl-2.0          lgpl VERSION2( 0)?
    lgpl-2.1          lgpl VERSION2 1( only)?
    lgpl-3.0          lgpl VERSION3( 0)?( only)?
    lgpl-2.1-or-later lgpl VERSION2 1 or (any )?later
    lgpl-3.0-or-later lgpl VERSION3( 0)? or (any )?later
    lgpl-2.1          (lgplv2|lgpl2) 1
    lgpl-3.0          (lgplv3|lgpl3)
    agpl-1.0          affero general public LICENSE( agpl)? VERSION1( 0)?
    agpl-3.0          affero general public LICENSE( agpl)? VERSION3( 0)?
    agpl-3.0-or-later affero general public LICENSE (\w+ ){0,8}VERSION3 (\w+ ){0,3}or (at your option )?(any )?later
    agpl-3.0          (agpl|affero)( gpl)? VERSION3( 0)?( only)?
    agpl-3.0-or-later agpl VERSION3( 0)? or (any )?later
    agpl-3.0          (agplv3|agpl3)
    gfdl-1.1          (gnu|gfdl)( free documentation LICENSE| fdl|(?<=gfdl)) VERSION1 1
    gfdl-1.2          (gnu|gfdl)( free documentation LICENSE| fdl|(?<=gfdl)) VERSION1 2
    gfdl-1.3          (gnu|gfdl)( free documentation LICENSE| fdl|(?<=gfdl)) VERSION1 3
    apache-1.0        apache( software)? LICENSE VERSION1 0
    apache-1.1        apache( software)?( LICENSE)? VERSION1 1
    apache-2.0        apache( software| public)? LICENSE VERSION2( 0)?
    apache-2.0        (apache|asl) VERSION2 0
    apache-2.0        apache org licenses license 2 0
    mpl-1.0           mozilla public LICENSE( mpl)? VERSION1 0
    mpl-1.1           mozilla public LICENSE( mpl)? VERSION1 1
    mpl-2.0           mozilla public LICENSE( mpl)? VERSION2( 0)?
    mpl-1.1           mpl VERSION1 1
    mpl-2.0           mpl VERSION2 0
    epl-1.0           eclipse public LICENSE( epl)? VERSION1( 0)?
    epl-2.0           eclipse public LICENSE( epl)? VERSION2( 0)?
    epl-1.0           epl (VERSION1 0|v10)
    epl-2.0           epl (VERSION2 0|v20)
    cddl-1.0          common development and distribution LICENSE( cddl)? VERSION1 0
    cddl-1.1          common development and distribution LICENSE( cddl)? VERSION1 1
    cddl-1.0          cddl VERSION1 0
    cddl-1.1          cddl VERSION1 1
    cpl-1.0           common public LICENSE( cpl)? VERSION1 0
    eupl-1.1          european union public LICENSE( eupl)? VERSION1 1
    eupl-1.2          european union public LICENSE( eupl)? VERSION1 2
    eupl-1.1          eupl VERSION1 1
    eupl-1.2          eupl VERSION1 2
    bsd-1-clause      bsd (1|one) clause
    bsd-2-clause      bsd (2|two) clause
    bsd-3-clause      bsd (3|three) clause
    bsd-4-clause      bsd (4|four) clause
    bsd-2-clause      (2|two) clause bsd
    bsd-3-clause      (3|three) clause bsd
    bsd-2-clause      simplified bsd( LICENSE)?
    bsd-3-clause      (new|revised|modified) bsd LICENSE
    bsd-4-clause      original bsd LICENSE
    bsd-2-clause-patent bsd 2 clause (plus )?patent
    bsd-3-clause-clear bsd 3 clause clear
    0bsd              bsd (0|zero) clause
    mit-0             mit (0 LICENSE|no attribution)
    artistic-1.0      artistic( LICENSE)? VERSION1 0
    artistic-2.0      artistic( LICENSE)? VERSION2 0
    afl-2.1           academic free LICENSE( afl)? VERSION2 1
    afl-3.0           academic free LICENSE( afl)? VERSION3 0
    osl-2.1           open software LICENSE( osl)? VERSION2 1
    osl-3.0           open software LICENSE( osl)? VERSION3 0
    ofl-1.1           open font LICENSE( ofl)? VERSION1 1
    ofl-1.1           ofl VERSION1 1
    bsl-1.0           boost software LICENSE VERSION1 0
    busl-1.1          business source LICENSE VERSION1 1
    busl-1.1          busl VERSION1 1
    elastic-2.0       elastic LICENSE VERSION2( 0)?
    php-3.0           php LICENSE VERSION3 0
    php-3.01          php LICENSE VERSION3 01
    zpl-2.0           zope public LICENSE( zpl)? VERSION2 0
    zpl-2.1           zope public LICENSE( zpl)? VERSION2 1
    lppl-1.3c         latex project public LICENSE( lppl)? (either )?VERSION1 3c?
    ecl-2.0           educational community LICENSE VERSION2 0
    cecill-2.1        cecill( LICENSE)? VERSION2 1
    apsl-2.0          apple public source LICENSE VERSION2 0
    mulanpsl-2.0      mulan (psl|permissive software LICENSE) VERSION2
    ogl-uk-2.0        open government LICENSE VERSION2( 0)?
    ogl-uk-3.0        open government LICENSE VERSION3( 0)?
    odbl-1.0          odbl VERSION1 0
    cc0-1.0           cc0 1 0( universal)?
    cc0-1.0           creativecommons org publicdomain zero 1 0
    cc-pdm-1.0        creativecommons org publicdomain mark 1 0
    mit               opensource org licenses? mit
    mit               spdx license identifier mit
    mit-0             spdx license identifier mit 0
    isc               spdx license identifier isc
    zlib              spdx license identifier zlib
    bsl-1.0           spdx license identifier bsl 1 0
    dl-de-by-2.0      datenlizenz deutschland namensnennung VERSION2 0
    etalab-2.0        licence ouverte( open licence)? VERSION2 0
    """

_NAME_PATTERNS = r"""
    gpl               general public LICENSE
    gpl               gnu (gpl|public LICENSE)
    gpl               gpl LICENSEd?
    gpl               licence publique générale gnu
    gpl               licencia pública general (de )?gnu
    lgpl              (lesser|library) (gnu )?general public LICENSE
    lgpl              lgpl
    agpl              affero (gnu )?(general public LICENSE|gpl)
    agpl              agpl
    gfdl              gnu (free documentation LICENSE|fdl)
    gfdl              gfdl
    apache            apache( software)? LICENSEd?
    mit               (mit|expat)( style| x11)? LICENSEd?
    mit               (license|licence|licencia) mit
    mit               (licensed|released|distributed) under (the )?mit
    bsd               bsd( style| like)? LICENSEd?
    bsd-2-clause      (freebsd|netbsd) LICENSE
    0bsd              0bsd
    isc               isc LICENSEd?
    x11               x11 LICENSE
    zlib              zlib( libpng)? LICENSE
    libpng            libpng LICENSE
    mpl               mozilla public LICENSE
    npl               netscape public LICENSE
    epl               eclipse public LICENSE
    bsd-3-clause      eclipse distribution LICENSE
    cddl              common development and distribution LICENSE
    cddl              cddl
    cpl               common public LICENSE
    cpal-1.0          common public attribution LICENSE
    eupl              european union public LICENSE
    eupl              eupl
    ipl-1.0           ibm public LICENSE
    spl-1.0           sun public LICENSE
    sissl             sun industry standards source LICENSE
    apsl              apple public source LICENSE
    ms-pl             (microsoft|ms) (public LICENSE|pl LICENSE)
    ms-rl             (microsoft|ms) (reciprocal LICENSE|rl LICENSE)
    ms-rsl            microsoft reference source LICENSE
    artistic          (perl|clarified) artistic LICENSE
    afl               academic free LICENSE
    osl               open software LICENSE
    ofl               open font LICENSE
    ubuntu-font-1.0   ubuntu font LICENSE
    ipa               ipa font LICENSE
    bitstream-vera    bitstream vera( fonts?)? LICENSE
    bsl-1.0           boost software LICENSE
    psf-2.0           python software foundation LICENSE
    psf-2.0           psf LICENSE
    php               php LICENSE
    ruby              ruby( s)? LICENSE
    postgresql        postgresql LICENSE
    openssl           (openssl|ssleay) LICENSE
    oldap             openldap public LICENSE
    curl              curl LICENSE
    vim               vim LICENSE
    tcl               tcl( tk)? LICENSE
    icu               icu LICENSE
    unicode           unicode( inc)? LICENSE
    imagemagick       imagemagick LICENSE
    ftl               freetype( project)? LICENSE
    ijg               independent jpeg group( s)? LICENSE
    sleepycat         sleepycat LICENSE
    ncsa              ncsa open source LICENSE
    nasa-1.3          nasa open source agreement
    w3c               w3c (software|document)( and document)?( notice and)? LICENSE
    zpl               zope public LICENSE
    erlpl-1.1         erlang public LICENSE
    lppl              latex project public LICENSE
    lpl               lucent public LICENSE
    qpl-1.0           q public LICENSE
    rpl               reciprocal public LICENSE
    upl-1.0           universal permissive LICENSE
    ecl               educational community LICENSE
    efl               eiffel forum LICENSE
    blueoak-1.0.0     blue oak model LICENSE
    cecill            cecill
    cecill-b          cecill b
    cecill-c          cecill c
    cern-ohl          cern (open hardware LICENSE|ohl)
    tapr-ohl-1.0      tapr open hardware LICENSE
    shl               solderpad( hardware)? LICENSE
    unlicense         unlicense
    wtfpl             wtfpl
    beerware          (beerware|beer)( ware|(?<=ware)) LICENSE
    json              json LICENSE
    hippocratic       hippocratic LICENSE
    sspl-1.0          server side public LICENSE
    sspl-1.0          sspl
    busl-1.1          business source LICENSE
    elastic           elastic LICENSE
    fsl               functional source LICENSE
    commons-clause    commons clause
    polyform-noncommercial polyform non ?commercial
    polyform-small-business polyform small business
    openrail          (openrail|creativeml)( open ?rail)?( m)?
    odbl              open database LICENSE
    odbl              odbl
    odc-by-1.0        open data commons attribution LICENSE
    odc-by-1.0        odc by
    pddl-1.0          public domain dedication (and )?LICENSE
    cdla-permissive   (cdla|community)( data LICENSE agreement|(?<=cdla)) permissive
    cdla-sharing      (cdla|community)( data LICENSE agreement|(?<=cdla)) sharing
    ogl               open government LICENSE
    opubl-1.0         open publication LICENSE
    open-game         open gam(e|ing) LICENSE
    nlod              norwegian LICENSE for open government data
    etalab            licence ouverte
    lal               licence art libre
    lal               free art LICENSE
    cc0-1.0           cc0
    cc0-1.0           (creative|cc)( commons|(?<=cc)) zero
    cc-pdm-1.0        public domain mark
    classpath-exception classpath exception
    llvm-exception    llvm exceptions?
    gcc-exception     gcc runtime library exception
    linux-syscall-note linux syscall note
    """

_HINT_PATTERNS = r"""
    all-rights-reserved all rights reserved
    all-rights-reserved alle rechte vorbehalten
    all-rights-reserved tous droits réservés
    all-rights-reserved todos los derechos reservados
    all-rights-reserved todos os direitos reservados
    all-rights-reserved tutti i diritti (sono )?riservati
    all-rights-reserved alle rechten voorbehouden
    all-rights-reserved все права защищены
    proprietary       (proprietary|confidential) and (confidential|proprietary)
    proprietary       (unauthorized|unauthorised) (copying|reproduction|distribution) (\w+ ){0,8}prohibited
    proprietary       reproduced (\w+ ){0,20}without (the )?(prior |express )*written (permission|consent)
    eula              end user LICENSE agreement
    non-commercial    (non|noncommercial)( commercial|(?<=commercial)) (use|purposes) only
    research-only     (research|academic|educational) (use|purposes) only
    public-domain     (released|placed|dedicated) (in|into|to) the public domain
    creative-commons  creative commons( LICENSE)?
    dual-licensed     dual LICENSEd
    """

# Optional Creative Commons license terms, as short codes and patterns for their full names.
_NON_COMMERCIAL = " non ?commercial"
_SHARE_ALIKE = " share ?alike"
_NO_DERIVATIVES = " no ?deriv(s|atives|ative works)"
_CREATIVE_COMMONS_TERMS = {
    "by": "",
    "by-sa": _SHARE_ALIKE,
    "by-nd": _NO_DERIVATIVES,
    "by-nc": _NON_COMMERCIAL,
    "by-nc-sa": _NON_COMMERCIAL + _SHARE_ALIKE,
    "by-nc-nd": _NON_COMMERCIAL + _NO_DERIVATIVES,
}
_CREATIVE_COMMONS_VERSIONS = ["", "-1.0", "-2.0", "-2.5", "-3.0", "-4.0"]


def _build_creative_commons_rules() -> list[Rule]:
    """Build rules for each Creative Commons license's abbreviation, full name and URL, with and without a version."""
    rules = []
    for (code, terms_pattern), version in product(
        _CREATIVE_COMMONS_TERMS.items(), _CREATIVE_COMMONS_VERSIONS
    ):
        abbrev, suffix = code.replace("-", " "), version.replace(
            "-", "( LICENSE)? VERSION"
        ).replace(".", " ")
        forms = [
            f"cc {abbrev}",
            f"creative commons attribution{terms_pattern}",
            f"creativecommons org licenses {abbrev}",
        ]
        rules += [
            Rule(f"cc-{code}{version}", VERSIONED if version else NAME, form + suffix)
            for form in forms
        ]
    return rules


RULES = [
    *_parse_rules(WORDING, _LICENSE_TEXT_PATTERNS),
    *_parse_rules(VERSIONED, _VERSIONED_PATTERNS),
    *_build_creative_commons_rules(),
    *_parse_rules(NAME, _NAME_PATTERNS),
    *_parse_rules(HINT, _HINT_PATTERNS),
]
