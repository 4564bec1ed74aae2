"""Detection rules for licenses and rights-reserved notices.

A pattern is a regular expression over lowercase words joined by single spaces, so "GPL-2.0+" becomes "gpl 2 0".
It matches whole words. "@" marks its keyword, or a group of alternative keywords: the pattern is evaluated only
where that keyword occurs, against a window of `MAX_CONTEXT_WORDS` words on each side.
"""

import re
from typing import NamedTuple

MAX_CONTEXT_WORDS = 14


class LicenseRule(NamedTuple):
    """A license detection rule. Rules without a label match false positives in order to suppress them."""

    label: str | None
    pattern: str
    priority: int
    confidence: float

    @property
    def keywords(self) -> list[str]:
        matches = re.findall(r"@(?:(\w+)|\(([\w|]+)\))(?= |\( |$)", self.pattern)
        if len(matches) != 1:
            raise ValueError(
                f"The pattern must mark one whole word or group of words with @: {self.pattern}"
            )
        return "".join(matches[0]).split("|")


_LICENSE = "licen[sc]e"
_VERSION = "(version |ver |v ?)?"
_GNU = (
    f"general public {_LICENSE}( as published by the free software foundation either)?"
)
_CC = "creativecommons org licenses"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(s|atives|ative works)"
_LICENSED_UNDER = "(licen[sc]ed|released|distributed|published|available|provided) under( the terms of)?( the| an?)?"
_NEGATION = "(not|never|no longer|(is|are|was|were)n t)"

NEGATION_PATTERNS = (
    f"{_NEGATION} {_LICENSED_UNDER} @(mit|bsd|apache|gpl|lgpl|agpl)( {_LICENSE})?( {_VERSION}[1-3]( [01])?)?",
    f"{_NEGATION} {_LICENSED_UNDER} @gnu( lesser| affero)? {_GNU}( {_VERSION}[1-3]( [01])?)?",
    "not( yet)? in the public @domain",
    "(is )?in the public @domain (name|names|registry)",
    "@(licensed|licenced) under( the)? (state|federal|local|national) laws?",
    "@apache 2 0 (web |http )?server",
    r"@apache 2 0 \d\d?",
)

# Excerpts from the license texts.
LICENSE_TEXTS = {
    "mit": (
        "permission is @hereby granted free of charge to any person obtaining a copy",
        "shall be included in all copies or @substantial portions of the software",
        "to deal in the software without @restriction including without limitation the rights",
    ),
    "apache-2": (
        f"you may not use this file except in @compliance with the {_LICENSE}",
        "licensed to the @apache software foundation asf under one or more",
        "terms and conditions for use @reproduction and distribution",
    ),
    "bsd": (
        "@redistribution and use in source and binary forms with or without modification",
        "@redistributions of source code must retain the above copyright notice",
        "@redistributions in binary form must reproduce the above copyright notice",
    ),
    "bsd-3-clause": (
        "be used to @endorse or promote products derived from this software",
    ),
    "bsd-4-clause": (
        "all @advertising materials mentioning features or use of this software must display",
    ),
    "isc": (
        "with or without fee is @hereby granted provided that the above copyright notice",
    ),
    "0bsd": (
        "for any purpose with or without fee is @hereby granted the software is provided",
    ),
    "zlib": (
        "the origin of this software must not be @misrepresented",
        "altered source versions must be @plainly marked as such",
    ),
    "bsl-1": (
        "permission is @hereby granted free of charge to any person or organization obtaining",
    ),
    "unlicense": (
        "this is free and @unencumbered software released into the public domain",
    ),
    "wtfpl": (r"you just do what the \w+ you @want to",),
    "beerware": ("you think this stuff is worth it you can buy me a @beer",),
    "json": ("the software shall be used for good not @evil",),
    "postgresql": (
        "for any purpose without fee and without a written agreement is @hereby granted",
    ),
    "ncsa": (
        "to deal with the software without @restriction including without limitation the rights",
    ),
    "openssl": ("this product includes software developed by the @openssl project",),
    "mpl-2": ("if a copy of the @mpl was not distributed with this file",),
    "ofl-1.1": ("neither the @font software nor any of its individual components",),
    "gfdl": ("with no @invariant sections no front cover texts",),
    "cc0": (
        "has @waived all copyright and related or neighbou?ring rights",
        "has @dedicated all copyright and related and neighbou?ring rights",
    ),
    "proprietary": (
        r"no part of this \w+ may be @reproduced",
        "may not be published broadcast @rewritten or redistributed",
        r"@(unauthorized|unauthorised) (copying|reproduction|distribution)( \w+){0,8} is( strictly)? prohibited",
        "without( the)?( prior| express){1,2} written @(permission|consent) (of|from) the (publisher|author|owner)",
    ),
}

# URLs where the licenses are published.
LICENSE_URLS = {
    "mit": (
        "@opensource org licenses? mit",
        "@mit license org",
        "@choosealicense com licenses mit",
    ),
    "apache-2": (
        "@apache org licenses license 2 0",
        "@opensource org licenses? apache 2 0",
    ),
    "bsd-2-clause": ("@opensource org licenses? bsd 2 clause",),
    "bsd-3-clause": ("@opensource org licenses? bsd 3 clause",),
    "isc": ("@opensource org licenses? isc",),
    "gpl-2": ("@gnu org licenses( old licenses)? gpl 2 0",),
    "gpl-3": ("@gnu org licenses gpl 3 0",),
    "lgpl-2.1": ("@gnu org licenses( old licenses)? lgpl 2 1",),
    "lgpl-3": ("@gnu org licenses lgpl 3 0",),
    "agpl-3": ("@gnu org licenses agpl( 3 0)?",),
    "gfdl": ("@gnu org (licenses|copyleft) fdl",),
    "mpl-2": ("@mozilla org( en us)? mpl 2 0",),
    "epl-1": ("@eclipse org legal epl v10",),
    "epl-2": ("@eclipse org legal epl (2 0|v20)",),
    "bsl-1": ("@boost org license 1 0",),
    "unlicense": ("@unlicense org",),
    "ofl-1.1": ("scripts @sil org ofl", "@openfontlicense org"),
    "odbl": ("@opendatacommons org licenses odbl",),
    "odc-by": ("@opendatacommons org licenses by",),
    "pddl": ("@opendatacommons org licenses pddl",),
    "ogl": ("@nationalarchives gov uk doc open government licence",),
    "cc-by": (f"@{_CC} by [1-4] [05]",),
    "cc-by-sa": (f"@{_CC} by sa",),
    "cc-by-nd": (f"@{_CC} by nd",),
    "cc-by-nc": (f"@{_CC} by nc",),
    "cc-by-nc-sa": (f"@{_CC} by nc sa",),
    "cc-by-nc-nd": (f"@{_CC} by nc nd",),
    "cc0": ("@creativecommons org publicdomain zero",),
    "public-domain": ("@creativecommons org publicdomain mark",),
}

# Names and identifiers that identify a specific license, including its version if there are several.
EXACT_NAMES = {
    "mit": (
        f"@(mit|expat) {_LICENSE}d?",
        f"{_LICENSED_UNDER} @mit",
        "spdx license identifier @mit",
        "(licence|licencia) @mit",
        "mit @lizenz veröffentlicht",
    ),
    "mit-0": ("@mit no attribution", "spdx license identifier @mit 0"),
    "x11": (f"@x11 {_LICENSE}",),
    "apache-1.1": (f"@apache( software)? {_LICENSE} {_VERSION}1 1",),
    "apache-2": (
        f"@apache( software)? {_LICENSE} {_VERSION}2( 0)?",
        "@apache v?2 0",
        f"@apache v?2 {_LICENSE}d?",
    ),
    "bsd-2-clause": (
        "@bsd (2|two) clause",
        "(2|two) clause @bsd",
        "simplified @bsd",
        f"@freebsd {_LICENSE}",
    ),
    "bsd-3-clause": (
        "@bsd (3|three) clause",
        "(3|three) clause @bsd",
        f"(new|modified|revised) @bsd {_LICENSE}",
    ),
    "bsd-4-clause": (
        "@bsd (4|four) clause",
        "(4|four) clause @bsd",
        f"original @bsd {_LICENSE}",
    ),
    "0bsd": ("@0bsd", "zero clause @bsd", "@bsd zero clause"),
    "isc": (f"@isc {_LICENSE}d?", "spdx license identifier @isc"),
    "gpl-1": (f"@gnu {_GNU} {_VERSION}1( 0)?", "@gpl (v1|1 0)", "@gplv1"),
    "gpl-2": (
        f"@gnu {_GNU} {_VERSION}2( 0)?",
        f"(gnu )?@gpl {_VERSION}2( 0)?",
        "@(gplv2|gpl2)",
    ),
    "gpl-3": (
        f"@gnu {_GNU} {_VERSION}3( 0)?",
        f"(gnu )?@gpl {_VERSION}3( 0)?",
        "@(gplv3|gpl3)",
    ),
    "lgpl-2": (f"@gnu library {_GNU} {_VERSION}2( 0)?", "@lgpl 2 0", "@lgplv2"),
    "lgpl-2.1": (
        f"(gnu )?@lesser {_GNU} {_VERSION}2 1",
        f"(gnu )?@lgpl {_VERSION}2 1",
        "@lgplv2 1",
    ),
    "lgpl-3": (
        f"(gnu )?@lesser {_GNU} {_VERSION}3( 0)?",
        f"(gnu )?@lgpl {_VERSION}3( 0)?",
        "@(lgplv3|lgpl3)",
    ),
    "agpl-3": (
        f"(gnu )?@affero {_GNU} {_VERSION}3( 0)?",
        f"(gnu )?@agpl {_VERSION}3( 0)?",
        "@(agplv3|agpl3)",
    ),
    "mpl-1.1": (f"@mozilla public {_LICENSE} {_VERSION}1 1", f"@mpl {_VERSION}1 1"),
    "mpl-2": (
        f"@mozilla public {_LICENSE} {_VERSION}2( 0)?",
        f"@mpl {_VERSION}2 0",
        "@mplv2",
    ),
    "epl-1": (f"@eclipse public {_LICENSE} {_VERSION}1( 0)?", f"@epl {_VERSION}1 0"),
    "epl-2": (f"@eclipse public {_LICENSE} {_VERSION}2( 0)?", f"@epl {_VERSION}2 0"),
    "cddl": (
        f"common development and @distribution {_LICENSE}",
        f"@cddl {_VERSION}1 [01]",
    ),
    "cpl-1": (f"@common public {_LICENSE}",),
    "eupl": (f"european @union public {_LICENSE}", f"@eupl {_VERSION}1 [0-2]"),
    "cecill": (f"@cecill( b| c)? ({_LICENSE}|v?2 [01])", "licence @cecill"),
    "artistic-1": (
        f"@artistic( {_LICENSE})? {_VERSION}1 0",
        "same terms as @perl itself",
    ),
    "artistic-2": (f"@artistic( {_LICENSE})? {_VERSION}2 0",),
    "afl": (f"@academic free {_LICENSE}", "@afl (2 1|3 0)"),
    "osl": ("open software @(license|licence)", "@osl (2 1|3 0)"),
    "ecl-2": (f"@educational community {_LICENSE}",),
    "bsl-1": (f"@boost software {_LICENSE}", "@bsl 1 0"),
    "busl-1.1": ("business source @(license|licence)", "@busl 1 1"),
    "sspl": ("server side public @(license|licence)", "@sspl (v1|1 0)"),
    "elastic-2": (f"@elastic {_LICENSE} {_VERSION}2( 0)?",),
    "commons-clause": (f"@commons clause {_LICENSE} condition",),
    "polyform": (
        "@polyform (noncommercial|strict|shield|perimeter|small business|free trial)",
    ),
    "ms-pl": (f"@microsoft public {_LICENSE}", "@spdx license identifier ms pl"),
    "ms-rl": (f"microsoft @reciprocal {_LICENSE}",),
    "zlib": (f"@zlib( libpng)? {_LICENSE}", "spdx license identifier @zlib"),
    "python-2": (f"@python software foundation {_LICENSE}", f"@psf {_LICENSE}"),
    "php-3": (f"@php {_LICENSE} {_VERSION}3 01?",),
    "ruby": (f"@ruby {_LICENSE}",),
    "postgresql": (f"@postgresql {_LICENSE}",),
    "openssl": (f"@(openssl|ssleay) {_LICENSE}",),
    "ncsa": (f"@ncsa open source {_LICENSE}",),
    "upl-1": (f"universal @permissive {_LICENSE}",),
    "lppl": (f"@latex project public {_LICENSE}", "@lppl 1 3c?"),
    "ofl-1.1": (f"(sil )?open @font {_LICENSE}", "@ofl 1 1"),
    "w3c": (f"@w3c (software|document)( and document)?( notice and)? {_LICENSE}",),
    "unicode": (f"@unicode( inc)? {_LICENSE}( agreement| v3)",),
    "zpl": (f"@zope public {_LICENSE}",),
    "mulan-2": (f"@mulan (psl v2|permissive software {_LICENSE})",),
    "blueoak-1": (f"blue @oak model {_LICENSE}",),
    "unlicense": ("(the|spdx license identifier) @unlicense",),
    "wtfpl": ("@wtfpl",),
    "beerware": (f"@beer ware {_LICENSE}", "@beerware"),
    "openrail": ("(creativeml|bigscience) @openrail", f"@responsible ai {_LICENSE}"),
    "gfdl": (f"@gnu free documentation {_LICENSE}", "@gfdl", "gnu @fdl"),
    "odbl": (f"open( data commons open)? @database {_LICENSE}", "@odbl"),
    "odc-by": (f"open data @commons attribution {_LICENSE}", "@odc by"),
    "pddl": (f"public domain @dedication and {_LICENSE}", "@pddl 1 0"),
    "cdla": (f"@community data {_LICENSE} agreement", "@cdla (permissive|sharing)"),
    "ogl": (f"open @government {_LICENSE}", "@ogl uk"),
    "etalab": ("licence @ouverte", "@etalab 2 0"),
    "dl-de": ("@datenlizenz deutschland",),
    "cc0": ("@cc0", "@cc zero", "creative @commons (zero|public domain dedication)"),
    "cc-by": (
        "@cc by [1-4] [05]",
        "creative commons @attribution",
        "commons @(namensnennung|atribución|paternité)",
    ),
    "cc-by-sa": (
        "@cc by sa",
        f"(creative commons )?@attribution {_SA}",
        "(commons )?namensnennung @weitergabe unter gleichen bedingungen",
        "(creative commons )?attribution @partage dans les mêmes conditions",
        "(commons )?@atribución compartir ?igual",
    ),
    "cc-by-nd": ("@cc by nd", f"(creative commons )?@attribution {_ND}"),
    "cc-by-nc": (
        "@cc by nc",
        f"(creative commons )?@attribution {_NC}",
        "(commons )?@namensnennung nicht kommerziell",
        "(creative commons )?@attribution pas d utilisation commerciale",
        "(commons )?@atribución no ?comercial",
    ),
    "cc-by-nc-sa": ("@cc by nc sa", f"(creative commons )?@attribution {_NC} {_SA}"),
    "cc-by-nc-nd": ("@cc by nc nd", f"(creative commons )?@attribution {_NC} {_ND}"),
}

# License family names and general rights statements.
FAMILY_NAMES = {
    "apache": (f"@apache( software)? {_LICENSE}d?",),
    "bsd": (f"@bsd( style)? {_LICENSE}d?", f"{_LICENSED_UNDER} @bsd"),
    "gpl": (
        "(gnu )?general public @(license|licence)",
        "gnu @gpl",
        f"@gpl {_LICENSE}d?",
        f"{_LICENSED_UNDER} @gpl",
        "licence publique générale @gnu",
        "licencia pública general( de)? @gnu",
    ),
    "lgpl": ("(gnu )?(lesser|library) general public @(license|licence)", "@lgpl"),
    "agpl": (f"(gnu )?@affero (general public {_LICENSE}|gpl)", "@agpl"),
    "mpl": (f"@mozilla public {_LICENSE}",),
    "epl": (f"@eclipse public {_LICENSE}",),
    "artistic": (f"{_LICENSED_UNDER}( perl)? @artistic {_LICENSE}",),
    "cc-by": (f"@cc by {_LICENSE}d?", f"{_LICENSED_UNDER} @cc by"),
    "creative-commons": (
        f"creative @commons ({_LICENSE}d?|lizenz)",
        "(licence|licencia) creative @commons",
    ),
    "public-domain": (
        "(released|placed|dedicated|is) (in|into|to) the public @domain",
        "public @domain mark",
        "@gemeinfrei",
        "dans le @domaine public",
        "(de|en el) @dominio público",
    ),
    "proprietary": (
        "all rights @reserved",
        "alle rechte @vorbehalten",
        "tous @droits réservés",
        "todos los derechos @reservados",
        "todos os direitos @reservados",
        "tutti i diritti( sono)? @riservati",
        "alle rechten @voorbehouden",
        "@proprietary and confidential",
        "confidential and @proprietary",
        "end user @(license|licence) agreement",
    ),
    "non-commercial": (
        "for( personal( and)?)? non @commercial (use|purposes) only",
        "not for @commercial use",
    ),
    "no-training": (
        "(may|must|shall) not be used (for|to) @(train|training) (ai|artificial intelligence|machine learning)",
        "text and data @mining( rights)?( is| are)? (reserved|prohibited)",
    ),
}

# Weak signals that an unspecified license or copyright applies.
HINTS = {
    "copyright": (
        r"@copyright( c| ©)? (19|20)\d\d",
        "@copyrighted (material|work|content)",
    ),
    "unknown-license": (
        r"@spdx license identifier \w+",
        r"@(licensed|licenced) under( the terms of)?( the| an?)? \w+",
        "see( the)?( file)? @(license|licence|copying)( file| txt| md)? for",
        "some rights @reserved",
    ),
}


def _build_rules(
    signatures: dict, priority: int, confidence: float
) -> list[LicenseRule]:
    return [
        LicenseRule(label, pattern, priority, confidence)
        for label in signatures
        for pattern in signatures[label]
    ]


RULES = (
    *_build_rules({None: NEGATION_PATTERNS}, 6, 0.0),
    *_build_rules(LICENSE_TEXTS, 5, 1.0),
    *_build_rules(LICENSE_URLS, 4, 0.95),
    *_build_rules(EXACT_NAMES, 3, 0.9),
    *_build_rules(FAMILY_NAMES, 2, 0.7),
    *_build_rules(HINTS, 1, 0.3),
)
