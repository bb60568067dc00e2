"""Licence detection rules, grouped by type of evidence from strongest to weakest.

Patterns match whole words of normalised text (lowercased, with punctuation replaced by single
spaces), so `GPL-2.0` becomes `gpl 2 0`. Each entry is (label, prefilter keywords, pattern), and every
match must contain at least one of the keywords. Within a group, more specific rules come first.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    """A licence detection rule. Rules earlier in a list have higher priority."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


_LICENSE = "licen[cs]e"
_LICENSE_KEYWORDS = "license licence"
_VERSION = "(?:version |ver |v ?)?"
_GPL = f"(?:gnu )?general public {_LICENSE}"
_BY_FSF = "(?:as published by the free software foundation )?"
_OR_LATER = f"(?:of the {_LICENSE} )?or (?:at your option )?(?:any )?later(?: version)?"
_CC_VERSION = "(?: [1-4] [05])?"
_ATTRIBUTION = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_SPDX = "spdx license identifier"
_GRANTED = "(?:licen[cs]ed|released|distributed|published|available) under (?:the terms of )?(?:the |an? )?"

# Negations: statements that a licence does not apply.
_NEGATION_SIGNATURES = (
    (
        "disclaimed",
        "gpl lgpl agpl",
        f"(?:not|no longer) {_GRANTED}(?:gnu )?[al]?gpl(?: {_VERSION}[1-3](?: [01])?)?",
    ),
    (
        "disclaimed",
        "general",
        f"(?:not|no longer) {_GRANTED}{_GPL}(?: {_VERSION}[1-3])?",
    ),
    (
        "disclaimed",
        _LICENSE_KEYWORDS,
        f"(?:not|no longer) {_GRANTED}(?:mit|bsd|isc|apache) {_LICENSE}",
    ),
    (
        "disclaimed",
        "commons",
        f"(?:not|no longer) {_GRANTED}creative commons(?: {_LICENSE})?",
    ),
    ("disclaimed", "domain", "not (?:yet )?in the public domain"),
)

# Machine-readable SPDX tags.
_SPDX_SIGNATURES = (
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only| or later)?"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only| or later)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("mit", "spdx", f"{_SPDX} mit"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("cc0", "spdx", f"{_SPDX} cc0 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
)

# Excerpts from licence texts and standard licence headers.
_LICENSE_TEXT_SIGNATURES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "portions",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organi[sz]ation obtaining",
    ),
    (
        "isc",
        "hereby",
        "and(?: or)? distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "hereby",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "names of its contributors may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "apache-2.0",
        "apache",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "warranties",
        "distributed on an as is basis without warranties or conditions of any kind",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php", "php", "this product includes php software freely available from"),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("beerware", "beer", "you can buy (?:me|us) a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("cddl", "cddl", "include this cddl header in each file"),
    ("ofl-1.1", "font", "with reserved font names?"),
    ("cc0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero {_GPL} {_BY_FSF}(?:either )?{_VERSION}3(?: 0)?(?: {_OR_LATER})?",
    ),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library {_GPL} {_BY_FSF}(?:either )?{_VERSION}2(?: 0)?(?: {_OR_LATER})?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser {_GPL} {_BY_FSF}(?:either )?{_VERSION}2(?: 1)?(?: {_OR_LATER})?",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser {_GPL} {_BY_FSF}(?:either )?{_VERSION}3(?: 0)?(?: {_OR_LATER})?",
    ),
    (
        "gpl-2.0-or-later",
        "general",
        f"{_GPL} {_BY_FSF}(?:either )?{_VERSION}2(?: 0)? {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "general",
        f"{_GPL} {_BY_FSF}(?:either )?{_VERSION}3(?: 0)? {_OR_LATER}",
    ),
    ("classpath-exception", "classpath", "subject to the classpath exception"),
    ("commons-clause", "sell", "does not grant to you the right to sell the software"),
    (
        "ogl-uk",
        "sector",
        "contains public sector information licensed under the open government licence",
    ),
    (
        "reserved",
        "reproduced",
        "no part of this (?:publication|book|work|document|(?:web ?)?site) may be reproduced",
    ),
    (
        "reserved",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
)

# Licence URLs.
_URL_SIGNATURES = (
    (
        "cc-by-nc-nd",
        "creativecommons",
        f"creativecommons org licenses by (?:nc nd|nd nc){_CC_VERSION}",
    ),
    (
        "cc-by-nc-sa",
        "creativecommons",
        f"creativecommons org licenses by nc sa{_CC_VERSION}",
    ),
    ("cc-by-nc", "creativecommons", f"creativecommons org licenses by nc{_CC_VERSION}"),
    ("cc-by-nd", "creativecommons", f"creativecommons org licenses by nd{_CC_VERSION}"),
    ("cc-by-sa", "creativecommons", f"creativecommons org licenses by sa{_CC_VERSION}"),
    ("cc-by", "creativecommons", f"creativecommons org licenses by{_CC_VERSION}"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org (?:licenses|copyleft) (?:lgpl|lesser)(?: 3 0)?"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org (?:licenses|copyleft) gpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl(?: 1 [1-3])?"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit(?: license)?"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mit", "choosealicense", "choosealicense com licenses mit"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("lppl", "lppl", "latex project org lppl"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
)

# Full licence names.
_FULL_NAME_SIGNATURES = (
    (
        "cc-by-nc-nd",
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_ND}{_CC_VERSION}",
    ),
    (
        "cc-by-nc-sa",
        "attribution",
        f"(?:creative commons )?attribution {_NC} {_SA}{_CC_VERSION}",
    ),
    (
        "cc-by-nc",
        "attribution",
        f"(?:creative commons )?attribution {_NC}{_CC_VERSION}",
    ),
    (
        "cc-by-nd",
        "attribution",
        f"(?:creative commons )?attribution {_ND}{_CC_VERSION}",
    ),
    (
        "cc-by-sa",
        "attribution",
        f"(?:creative commons )?attribution {_SA}{_CC_VERSION}",
    ),
    ("cc-by-nc", "commerciale", "attribution pas d[ ’]utilisation commerciale"),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    ("cc-by", "attribution", f"{_ATTRIBUTION}{_CC_VERSION}"),
    ("cc0", "commons", "creative commons (?:zero|cc0|public domain dedication)"),
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)"),
    (
        "lgpl",
        "lesser library",
        f"(?:gnu )?(?:lesser|library) general public {_LICENSE}",
    ),
    ("gpl-1.0", "general", f"{_GPL} {_BY_FSF}{_VERSION}1(?: 0)?"),
    (
        "gpl-2.0",
        "general",
        f"{_GPL} {_BY_FSF}{_VERSION}2(?: 0)?|version 2 of the {_GPL}",
    ),
    (
        "gpl-3.0",
        "general",
        f"{_GPL} {_BY_FSF}{_VERSION}3(?: 0)?|version 3 of the {_GPL}",
    ),
    ("gpl", "gnu", f"gnu (?:general )?public {_LICENSE}"),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "licencia", "licencia pública general(?: de)?(?: gnu)?"),
    (
        "gfdl",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE}(?: {_VERSION}1 [1-3])?",
    ),
    ("gfdl", "dokumentation", "gnu lizenz für freie dokumentation"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    ("apache-2.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}2(?: 0)?"),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSE}"),
    ("apache", "apache", f"apache (?:software )?{_LICENSE}"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mit", _LICENSE_KEYWORDS, f"(?:mit|expat|mit x11)(?: style)? {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("0bsd", "bsd", "bsd zero clause|zero clause bsd"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd) {_LICENSE}",
    ),
    ("bsd", "bsd", f"bsd(?: style| like)? {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}1 0"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}2 0"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", _LICENSE_KEYWORDS, f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    (
        "cecill",
        "cecill",
        f"licence cecill(?: [bc])?|cecill(?: [bc])? (?:free software )?{_LICENSE}",
    ),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION}2(?: 0)?"),
    (
        "artistic",
        "artistic",
        f"(?:perl |clarified )?artistic {_LICENSE} {_VERSION}1 0|perl artistic {_LICENSE}",
    ),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", _LICENSE_KEYWORDS, f"open software {_LICENSE} {_VERSION}[1-3] [01]"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("busl", _LICENSE_KEYWORDS, f"business source {_LICENSE}"),
    ("sspl", _LICENSE_KEYWORDS, f"server side public {_LICENSE}"),
    ("elastic", "elastic", f"elastic {_LICENSE}(?: {_VERSION}2(?: 0)?)?"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    (
        "polyform",
        "polyform",
        f"polyform (?:noncommercial|shield|small business|strict|free trial) {_LICENSE}",
    ),
    ("commons-clause", "commons", f"commons clause(?: {_LICENSE} condition)?"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("upl", "permissive", f"universal permissive {_LICENSE}"),
    ("ncsa", "illinois", f"university of illinois(?: ncsa)? open source {_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("psf", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE} {_VERSION}3 01?"),
    ("ruby", "ruby", f"ruby(?: s)? {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document| notice and)? {_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode(?: inc)? {_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE}"),
    ("mulan", "mulan", f"mulan (?:permissive software {_LICENSE}|psl)"),
    ("blueoak", "oak", f"blue oak model {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution {_LICENSE}"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "cdla",
        _LICENSE_KEYWORDS,
        f"community data {_LICENSE} agreement(?: permissive| sharing)?",
    ),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("ogl-uk", _LICENSE_KEYWORDS, f"open government {_LICENSE}"),
    ("opl-uk", "parliament", f"open parliament {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte(?: open licence| etalab)?"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland(?: namensnennung| zero)?"),
    ("lal", _LICENSE_KEYWORDS, f"free art {_LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("open-game", _LICENSE_KEYWORDS, f"open gam(?:e|ing) {_LICENSE}"),
    (
        "openrail",
        "openrail rail",
        "(?:creativeml|bigscience|bigcode) open ?rail(?: m)?",
    ),
)

# Abbreviated licence names, which may be only incidental mentions.
_SHORT_NAME_SIGNATURES = (
    ("cc-by-nc-nd", "cc", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("agpl-3.0", "agpl agplv3 agpl3", f"agplv?3|agpl {_VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", f"lgplv?2 1|lgpl {_VERSION}2 1"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", f"lgplv?3|lgpl {_VERSION}3(?: 0)?"),
    (
        "gpl-2.0-or-later",
        "gpl gplv2",
        f"(?:gplv2|gpl {_VERSION}2(?: 0)?) or (?:later|newer)",
    ),
    (
        "gpl-3.0-or-later",
        "gpl gplv3",
        f"(?:gplv3|gpl {_VERSION}3(?: 0)?) or (?:later|newer)",
    ),
    ("gpl-2.0", "gpl gplv2 gpl2", f"gplv?2|gpl {_VERSION}2(?: 0)?"),
    ("gpl-3.0", "gpl gplv3 gpl3", f"gplv?3|gpl {_VERSION}3(?: 0)?"),
    ("agpl", "agpl", f"gnu agpl|agpl {_LICENSE}d?"),
    ("lgpl", "lgpl", f"gnu lgpl|lgpl {_LICENSE}d?"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|{_GRANTED}gpl"),
    ("gfdl", "gfdl fdl", "gfdl(?: 1 [1-3])?|gnu fdl"),
    ("apache-2.0", "apache", f"(?:{_GRANTED}|{_LICENSE} )apache {_VERSION}2(?: 0)?"),
    ("mit", "licensed licenced", "mit licen[cs]ed|licen[cs]ed under (?:the )?mit"),
    ("mit", "license", "license mit"),
    ("bsd", "bsd", f"bsd licen[cs]ed|{_GRANTED}bsd"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION}2 0"),
    ("epl-2.0", "epl", f"epl {_VERSION}2 0"),
    ("eupl", "eupl", f"eupl {_VERSION}1 [0-2]"),
    ("cddl", "cddl", f"cddl {_VERSION}1 [01]"),
    ("odbl", "odbl", "odbl(?: 1 0)?"),
    ("odc-by", "odc", "odc by(?: 1 0)?"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
)

# Notices that reserve or waive rights without naming a licence.
_NOTICE_SIGNATURES = (
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated|is|are) (?:in|into|to) the public domain",
    ),
    ("public-domain", "restrictions", "no known copyright restrictions"),
    ("public-domain", "gemeinfrei", "(?:ist|sind) gemeinfrei"),
    ("public-domain", "domaine", "(?:est|placée?|tombée?) dans le domaine public"),
    ("public-domain", "dominio", "(?:está en el|es de) dominio público"),
    ("reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "reserved",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("reserved", "direitos", "todos os direitos reservados"),
    ("reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("reserved", "wszelkie", "wszelkie prawa zastrzeżone"),
    ("reserved", "защищены", "[Вв]се права защищены"),
    ("some-reserved", "reserved", "some rights reserved"),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", _LICENSE_KEYWORDS, f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "no-training",
        "mining",
        "rights for text and data mining(?: and)?(?: ai training)?",
    ),
    (
        "no-training",
        "train",
        "may not be used to train (?:any )?(?:ai|artificial intelligence|machine learning)",
    ),
)

# Generic phrases for the three most common kinds of licence terms.
_PLAIN_PHRASE_SIGNATURES = (
    ("cc-by", "cc", "cc by"),
    ("gpl", "general", "general public license"),
    ("reserved", "reserved", "all rights reserved"),
)

RULES = tuple(
    Rule(label, tuple(keywords.split()), pattern, confidence)
    for signatures, confidence in (
        (_NEGATION_SIGNATURES, 0.0),
        (_SPDX_SIGNATURES, 1.0),
        (_LICENSE_TEXT_SIGNATURES, 0.95),
        (_URL_SIGNATURES, 0.9),
        (_FULL_NAME_SIGNATURES, 0.85),
        (_SHORT_NAME_SIGNATURES, 0.7),
        (_NOTICE_SIGNATURES, 0.6),
        (_PLAIN_PHRASE_SIGNATURES, 0.5),
    )
    for label, keywords, pattern in signatures
)

# The plain-phrase rules come last in `RULES`, starting at this index.
FIRST_PLAIN_PHRASE_INDEX = len(RULES) - len(_PLAIN_PHRASE_SIGNATURES)
