"""Signatures of licences, as hand-written patterns over plain words.

Texts are matched in lower case with one space between words and nothing else,
so "GPL-3.0" reads "gpl 3 0".  In a pattern, <3.0> stands for that version with
or without "version" or "v" and with an optional ".0".
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: label | words of which one must occur (a+b: both) | name of the licence
NAMES = """
0bsd | 0bsd zero+bsd | 0bsd|zero clause bsd(?: license)?|bsd zero clause license
afl-3 | academic afl | academic free license(?: <3.0>)?|afl <3.0>
agpl-1 | affero | affero general public license <1.0>
agpl-3 | affero agpl agplv3 | (?:gnu )?affero general public license(?: <3.0>)?|agpl ?<3.0>
apache-1 | apache | apache(?: software)? license <1.[01]>
apache-2 | apache apache2 | apache(?: software)? license(?: <2.0>)?|apache ?2(?: 0)? license|apache <2.0>
apsl-2 | apsl apple | apple public source license(?: <2.0>)?|apsl <2.0>
artistic-1 | artistic | artistic license <1.0>
artistic-2 | artistic | artistic license(?: <2.0>)?
beerware | beerware beer | beer ?ware license
bittorrent | bittorrent | bittorrent open source license(?: <1.[01]>)?
blueoak-1 | blue+oak | blue oak model license(?: <1.0>)?
bsd-2 | bsd freebsd | (?:bsd 2|2|two) clause (?:bsd )?(?:license|bsd|simplified)|simplified bsd license|freebsd license
bsd-3 | bsd | (?:bsd 3|3|three) clause (?:bsd )?(?:license|bsd|new)|(?:new|modified|revised) bsd license
bsd-4 | bsd | (?:bsd 4|4|four) clause (?:bsd )?(?:license|bsd)|original bsd license
bsd | bsd | bsd(?: style)? license
bsl-1 | boost | boost software license(?: <1.0>)?
busl-1 | business busl | business source license(?: <1.1>)?|busl <1.1>
cal-1 | cryptographic | cryptographic autonomy license(?: <1.0>)?
cc-by | cc creative | (?:cc|creative commons) (?:by|attribution)(?: license)?(?: <[1234].[05]>)?
cc-by-nc | cc creative | (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial)(?: license)?(?: <[1234].[05]>)?
cc-by-nc-nd | cc creative | (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:nd|no ?deriv(?:s|atives|ative works))(?: license)?(?: <[1234].[05]>)?
cc-by-nc-sa | cc creative | (?:cc|creative commons) (?:by|attribution) (?:nc|non ?commercial) (?:sa|share ?alike)(?: license)?(?: <[1234].[05]>)?
cc-by-nd | cc creative | (?:cc|creative commons) (?:by|attribution) (?:nd|no ?deriv(?:s|atives|ative works))(?: license)?(?: <[1234].[05]>)?
cc-by-sa | cc creative | (?:cc|creative commons) (?:by|attribution) (?:sa|share ?alike)(?: license)?(?: <[1234].[05]>)?
cc0 | cc0 creative | cc0(?: <1.0>)?(?: universal)?|creative commons zero(?: <1.0>)?
cc-pdm | creative cc | (?:cc|creative commons) public domain mark(?: <1.0>)?
cddl-1 | cddl distribution | common development and distribution license(?: <1.[01]>)?|cddl(?: <1.[01]>)?
cecill-2 | cecill | cecill(?: license)? <2.[01]>
cecill-b | cecill | cecill b(?: license)?
cecill-c | cecill | cecill c(?: license)?
cern-ohl | cern | cern open hardware licen[cs]e(?: <[12].[012]>)?
cpal-1 | attribution cpal | common public attribution license(?: <1.0>)?|cpal <1.0>
cpl-1 | common | common public license <1.0>
curl | curl | curl license
ecl-2 | educational | educational community license(?: <2.0>)?
efl-2 | eiffel | eiffel forum license(?: <2.0>)?
elastic-2 | elastic | elastic license(?: <2.0>)?
epl-1 | eclipse epl | eclipse public license <1.0>|epl <1.0>
epl-2 | eclipse epl | eclipse public license(?: <2.0>)?|epl <2.0>
etalab-2 | etalab ouverte | (?:etalab )?licence ouverte(?: <2.0>)?|etalab <2.0>
eupl-1 | eupl european | european union public licen[cs]e(?: <1.[012]>)?|eupl <1.[012]>
fair | fair | fair license
fdl-1 | gfdl gnu | gnu free documentation license(?: <1.[123]>)?|gfdl(?: <1.[123]>)?
fsl-1 | functional | functional source license(?: <1.[01]>)?
ftl | freetype | freetype(?: project)? license
gpl | gnu gpl | gnu general public license|gnu gpl|gpl license
gpl-1 | gnu gpl gplv1 | (?:gnu )?general public license <1.0>|(?:gnu )?gpl ?<1.0>
gpl-2 | gnu gpl gplv2 gpl2 | (?:gnu )?general public license <2.0>|(?:gnu )?gpl ?<2.0>
gpl-3 | gnu gpl gplv3 gpl3 | (?:gnu )?general public license <3.0>|(?:gnu )?gpl ?<3.0>
hippocratic | hippocratic | hippocratic license(?: <[123].[01]>)?
hpnd | historical hpnd | historical permission notice and disclaimer
icu | icu | icu license
ijg | ijg jpeg | independent jpeg group license|ijg license
imagemagick | imagemagick | imagemagick license
ipl-1 | ibm | ibm public license(?: <1.0>)?
isc | isc | isc license|internet systems consortium license
lgpl-2 | lgpl lgplv2 library | gnu library general public license(?: <2.0>)?|lgpl ?<2.0>
lgpl-2.1 | lesser lgpl | (?:gnu )?lesser general public license <2.1>|lgpl ?v?2 1
lgpl-3 | lesser lgpl lgplv3 lgpl3 | (?:gnu )?lesser general public license <3.0>|lgpl ?<3.0>
lgpl | lesser lgpl | gnu lesser general public license|gnu lgpl|lgpl license
libpng | libpng | libpng license
libtiff | libtiff | libtiff license
llama-2 | llama | llama 2 community license(?: agreement)?
llama-3 | llama | (?:meta )?llama 3(?: [1234])? community license(?: agreement)?
lppl-1 | latex lppl | latex project public license(?: <1.[0123]>)?[abc]?|lppl <1.[0123]>[abc]?
mit | mit+license mit+licence expat x11 | (?:mit|expat|x11)(?: x11| style)? licen[cs]e
mit-0 | attribution mit | mit no attribution(?: license)?|mit 0 license
mpl-1 | mozilla mpl | mozilla public license <1.[01]>|mpl <1.[01]>
mpl-2 | mozilla mpl | mozilla public license(?: <2.0>)?|mpl <2.0>
ms-pl | microsoft | microsoft public license
ms-rl | microsoft | microsoft reciprocal license
mulan-2 | mulan | mulan (?:permissive software license|psl)(?: <2.0>)?
ncsa | ncsa illinois | university of illinois ncsa open source license|ncsa license
nokia | nokia | nokia open source license
odbl-1 | odbl database | open (?:data commons open )?database license(?: <1.0>)?|odbl(?: <1.0>)?
odc-by | attribution odc | open data commons attribution license(?: <1.0>)?|odc by(?: <1.0>)?
ofl-1 | sil ofl | (?:sil )?open font license(?: <1.[01]>)?|sil ofl(?: <1.[01]>)?
ogl-3 | government | open government licen[cs]e(?: <[123].0>)?
openldap | openldap | openldap public license(?: <2.8>)?
openrail-m | openrail rail | (?:creative ml )?open ?rail m(?: license)?|responsible ai license
openssl | openssl | openssl license
osl-3 | osl | open software license(?: <3.0>)?|osl <3.0>
pddl-1 | dedication pddl | (?:open data commons )?public domain dedication and license(?: <1.0>)?|pddl(?: <1.0>)?
php-3 | php | php license(?: <3.[01]>)?
polyform | polyform | polyform (?:noncommercial|small business|shield|strict|internal use) license(?: <1.0>)?
postgresql | postgresql | postgresql licen[cs]e
psf-2 | python psf | python(?: software foundation)? license(?: <2.0>)?|psf license(?: <2.0>)?
qpl-1 | qpl | q public license(?: <1.0>)?|qpl <1.0>
ruby | ruby | ruby license
sleepycat | sleepycat | sleepycat license
sspl-1 | server sspl | server side public license(?: <1.0>)?|sspl(?: <1.0>)?
unlicense | unlicense unlicence | (?:the )?unlicen[cs]e
upl-1 | universal upl | universal permissive license(?: <1.0>)?|upl <1.0>
vim | vim | vim license
w3c | w3c | w3c software(?: notice and)? license
wtfpl | wtfpl | wtfpl(?: <[12].0>)?|do what the f\\w+ you want to public license
x-free86 | xfree86 | xfree86 license(?: <1.[01]>)?
zlib | zlib | zlib(?: libpng)? license
zpl-2 | zope zpl | zope public license(?: <2.[01]>)?|zpl <2.[01]>
"""

#: label | a word that must occur | sentence of the licence's own text
SENTENCES = """
agpl-3 | remotely | all users interacting with it remotely through a computer network
apache-2 | obtain | you may not use this file except in compliance with the license you may obtain a copy of the license at
apache-2 | worldwide | grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
artistic-2 | copyright | everyone is permitted to copy and distribute verbatim copies of this license document but changing it is not allowed preamble this license establishes the terms
beerware | beer | if we meet some day and you think this stuff is worth it you can buy me a beer
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3 | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4 | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsl-1 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
cc0 | affirmer | affirmer hereby overtly fully permanently irrevocably and unconditionally waives
cc-by-nc | noncommercial | you may not use the material for commercial purposes
cc-by-sa | transform | if you remix transform or build upon the material you must distribute your contributions under the same license as the original
epl-2 | accompanying | the accompanying program is provided under the terms of this eclipse public license
fdl-1 | invariant | with no invariant sections no front cover texts and no back cover texts
gpl | redistribute | this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
gpl | fitness | see the gnu general public license for more details
isc | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
lgpl | redistribute | this library is free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
mit | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | copyright | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mpl-2 | subject | this source code form is subject to the terms of the mozilla public license
mpl-1 | subject | the contents of this file are subject to the mozilla public license
ms-pl | contributor | each contributor grants you a non exclusive worldwide royalty free copyright license to reproduce its contribution
ofl-1 | font | this font software is licensed under the sil open font license
postgresql | paragraphs | provided that the above copyright notice and this paragraph and the following two paragraphs appear in all copies
public-domain | domain | this (?:work|software|document|file|code|text|book) (?:is|has been (?:placed|released)) (?:in|into) the public domain
public-domain | domain | (?:dedicated|released|placed) (?:in|in?to) the public domain
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | fuck | you just do what the fuck you want to
zlib | misrepresented | the origin of this software must not be misrepresented you must not claim that you wrote the original software
proprietary | reserved | all rights reserved (?:no part of|unauthori[sz]ed)
proprietary | confidential | proprietary and confidential
"""

#: How a licence is named, the strongest form first: kind, words before the name, confidence.
FORMS = [
    ("tag", "spdx license identifier ", 0.99),
    ("notice", "(?:licensed|released|distributed|published|provided|available|covered|offered|shared|redistributed|made available) "
               "(?:to you )?under (?:an? |the )?(?:terms (?:and conditions )?of (?:an? |the )?)?", 0.95),
    ("name", "", 0.6),
]


@dataclass(frozen=True)
class Rule:
    """A signature; of overlapping ones that with the lower ``rank`` is preferred."""

    label: str
    kind: str
    rank: int
    confidence: float
    keywords: tuple[frozenset[str], ...]
    pattern: re.Pattern


def _version(found: re.Match) -> str:
    """The pattern of one version, such as 3.0 or 1.[01]."""
    major, minor = found[1], found[2]
    optional = "0" in minor
    return f"(?:version |v ?)?{major}" + (f"(?: {minor})?" if optional else f" {minor}")


def _compiled(pattern: str) -> re.Pattern:
    whole = re.sub(r"<(\d|\[\d+\])\.(\d|\[\d+\])>", _version, pattern)
    return re.compile(rf"(?<= )(?=({whole}) )".encode())  # looks ahead, so that places may overlap


def phrase_rules(phrases: dict[str, str]) -> list[Rule]:
    """Rules for plain phrases, which come before all others."""
    return [Rule(label, "phrase", 0, 0.95, (frozenset(phrase.split()),), _compiled(re.escape(phrase).replace("\\ ", " ")))
            for phrase, label in phrases.items()]


def stock_rules() -> list[Rule]:
    """Every form of every name, and the sentences."""
    table = lambda text: [[part.strip() for part in line.split(" | ", 2)] for line in text.strip().splitlines()]
    rules = []
    for label, words, name in table(NAMES):
        keywords = tuple(frozenset(w.split("+")) for w in words.split())
        for rank, (kind, lead, confidence) in enumerate(FORMS):
            identifier = f"|{label.replace('-', ' ').replace('.', ' ')}" if kind == "tag" else ""
            needed = (frozenset(["spdx"]),) if kind == "tag" else keywords
            rules.append(Rule(label, kind, 1 + 2 * rank, confidence, needed, _compiled(f"{lead}(?:{name}{identifier})")))
    for label, word, sentence in table(SENTENCES):
        rules.append(Rule(label, "text", 2, 0.97, (frozenset([word]),), _compiled(sentence)))
    return rules
