"""Signature rules for license mentions: ``label | priority | keyword | pattern``.

Patterns match whole words of a normalized text: ASCII letters in lower case,
single spaces between words, no ASCII punctuation.  A rule is tried only where
its keyword occurs, so every spelling that a pattern accepts must contain it.
Priority (0 to 100) says how surely the words state a license: full grants and
identifiers rank above names, names above hints.
"""

RULES = r"""
gpl | 60 | general public | gnu general public license
gpl | 55 | general public | general public license
gpl | 50 | gpl | gnu gpl
gpl | 40 | gpl | (?:under|by) the gpl
gpl-1.0 | 80 | general public | gnu general public license (?:as published by the free software foundation )?(?:either )?version 1
gpl-1.0 | 90 | gpl 1 | spdx license identifier gpl 1 0(?: only| or later)?
gpl-2.0 | 80 | general public | gnu general public license (?:as published by the free software foundation )?(?:either )?version 2(?: 0)?
gpl-2.0 | 75 | gpl | gpl ?v?2(?: 0)?
gpl-2.0 | 75 | gplv2 | gplv2(?: only)?
gpl-2.0-or-later | 85 | any later | general public license .{0,80}version 2 .{0,40}any later version
gpl-2.0-or-later | 85 | gplv2 | gplv2 or later
gpl-2.0-only | 90 | gpl 2 | spdx license identifier gpl 2 0(?: only)?
gpl-2.0-or-later | 92 | gpl 2 | spdx license identifier gpl 2 0 or later
gpl-3.0 | 80 | general public | gnu general public license (?:as published by the free software foundation )?(?:either )?version 3(?: 0)?
gpl-3.0 | 75 | gpl | gpl ?v?3(?: 0)?
gpl-3.0 | 75 | gplv3 | gplv3(?: only)?
gpl-3.0-or-later | 85 | any later | general public license .{0,80}version 3 .{0,40}any later version
gpl-3.0-or-later | 85 | gplv3 | gplv3 or later
gpl-3.0-only | 90 | gpl 3 | spdx license identifier gpl 3 0(?: only)?
gpl-3.0-or-later | 92 | gpl 3 | spdx license identifier gpl 3 0 or later
gpl-classpath-exception | 85 | classpath | (?:with )?(?:the )?classpath exception
gpl-font-exception | 80 | font exception | (?:gpl )?font exception
gcc-runtime-exception | 85 | runtime library | gcc runtime library exception
lgpl | 65 | lesser general | gnu lesser general public license
lgpl | 65 | library general | gnu library general public license
lgpl | 50 | lgpl | (?:gnu )?lgpl
lgpl-2.0 | 82 | library general | library general public license .{0,60}version 2(?: 0)?
lgpl-2.1 | 82 | lesser general | lesser general public license .{0,60}version 2 1
lgpl-2.1 | 78 | lgpl | lgpl v?2 1
lgpl-2.1 | 90 | lgpl 2 1 | spdx license identifier lgpl 2 1 (?:only|or later)
lgpl-3.0 | 82 | lesser general | lesser general public license .{0,60}version 3(?: 0)?
lgpl-3.0 | 78 | lgpl | lgpl v?3(?: 0)?
lgpl-3.0 | 90 | lgpl 3 | spdx license identifier lgpl 3 0 (?:only|or later)
agpl | 65 | affero | (?:gnu )?affero general public license
agpl | 50 | agpl | (?:gnu )?agpl
agpl-3.0 | 82 | affero | affero general public license .{0,60}version 3(?: 0)?
agpl-3.0 | 78 | agpl | agpl ?v?3(?: 0)?
agpl-3.0 | 90 | agpl 3 | spdx license identifier agpl 3 0 (?:only|or later)
gfdl | 65 | free documentation | gnu free documentation license
gfdl-1.2 | 80 | free documentation | free documentation license version 1 2
gfdl-1.3 | 80 | free documentation | free documentation license version 1 3
gpl | 70 | free software you can | free software you can redistribute it and or modify it under the terms of the gnu general public license
apache | 60 | apache license | apache license
apache-1.1 | 80 | apache | apache (?:software )?license version 1 1
apache-2.0 | 85 | apache license | (?:licensed under the )?apache license version 2 0
apache-2.0 | 75 | apache 2 | apache 2(?: 0)?(?: license)?
apache-2.0 | 78 | apache license | apache license 2 0
apache-2.0 | 90 | apache 2 0 | spdx license identifier apache 2 0
apache-2.0 | 80 | apache org licenses | (?:http|https) www apache org licenses license 2 0
apache-2.0 | 82 | except in compliance | you may not use this file except in compliance with the license
mit | 60 | mit license | (?:the )?mit license
mit | 55 | mit licensed | mit licensed
mit | 70 | licensed under | licensed under the mit(?: license)?
mit | 90 | identifier mit | spdx license identifier mit
mit | 85 | free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | 70 | opensource org licenses mit | opensource org licenses mit(?: license)?
mit-0 | 82 | mit no attribution | mit no attribution(?: license)?
x11 | 70 | x11 license | x11 license
expat | 70 | expat license | expat license
bsd | 55 | bsd license | (?:the )?bsd license
bsd | 55 | bsd style | bsd style license
bsd-2-clause | 78 | bsd | (?:bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd)(?: license)?
bsd-2-clause | 90 | bsd 2 clause | spdx license identifier bsd 2 clause
bsd-3-clause | 78 | bsd | (?:bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)(?: license)?
bsd-3-clause | 90 | bsd 3 clause | spdx license identifier bsd 3 clause
bsd-3-clause | 85 | endorse or promote | may be used to endorse or promote products derived from this software
bsd-4-clause | 78 | bsd | (?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?
bsd-4-clause | 85 | all advertising | all advertising materials mentioning features or use of this software
bsd-2-clause | 70 | source and binary | redistribution and use in source and binary forms with or without modification are permitted
0bsd | 80 | zero clause | (?:bsd )?zero clause(?: bsd)?(?: license)?
0bsd | 90 | 0bsd | (?:spdx license identifier )?0bsd
isc | 60 | isc license | (?:the )?isc license
isc | 90 | identifier isc | spdx license identifier isc
isc | 80 | with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
mpl | 60 | mozilla public | mozilla public license
mpl-1.1 | 80 | mozilla public | mozilla public license (?:version|v) ?1 1
mpl-2.0 | 80 | mozilla public | mozilla public license (?:version |v ?)?2 0
mpl-2.0 | 90 | mpl 2 0 | (?:spdx license identifier )?mpl 2 0
mpl-2.0 | 82 | source code form | this source code form is subject to the terms of the mozilla public license
epl | 60 | eclipse public | eclipse public license
epl-1.0 | 80 | eclipse public | eclipse public license (?:version |v ?)?1 0
epl-2.0 | 80 | eclipse public | eclipse public license (?:version |v ?)?2 0
epl-2.0 | 90 | epl 2 0 | (?:spdx license identifier )?epl 2 0
edl-1.0 | 75 | eclipse distribution | eclipse distribution license(?: v 1 0)?
cpl-1.0 | 75 | common public license | common public license(?: version 1 0)?
ipl-1.0 | 75 | ibm public | ibm public license(?: version 1 0)?
cddl | 65 | common development | common development and distribution license
cddl-1.0 | 85 | cddl 1 0 | cddl 1 0
cddl-1.1 | 85 | cddl 1 1 | cddl 1 1
cpal-1.0 | 75 | common public attribution | common public attribution license(?: version 1 0)?
eupl | 65 | european union public | european union public licen[cs]e
eupl-1.1 | 80 | eupl | eupl v? ?1 1
eupl-1.2 | 80 | eupl | eupl v? ?1 2
osl-3.0 | 75 | open software license | open software license(?: (?:version|v) ?3 0)?
afl-3.0 | 75 | academic free | academic free license(?: (?:version|v) ?3 0)?
artistic | 60 | artistic license | (?:the )?(?:perl )?artistic license
artistic-1.0 | 80 | artistic license | artistic license (?:version )?1 0
artistic-2.0 | 80 | artistic license | artistic license (?:version )?2 0
perl | 75 | as perl itself | (?:under )?the same terms as perl itself
python-2.0 | 75 | python software foundation | python software foundation license(?: version 2)?
psf | 60 | psf license | psf license
php-3.01 | 75 | php license | (?:the )?php license(?: version 3 01)?
ruby | 70 | ruby license | (?:the )?ruby license
ruby | 70 | as ruby itself | the same terms as ruby itself
zlib | 65 | zlib license | zlib license
zlib | 80 | zlib libpng | zlib libpng license
zlib | 82 | without any express | provided as is without any express or implied warranty in no event will the authors be held liable
libpng-2.0 | 75 | libpng license | libpng license(?: version 2)?
openssl | 75 | openssl license | openssl license
ssleay | 75 | ssleay | (?:original )?ssleay license
curl | 75 | curl license | curl license
ijg | 75 | independent jpeg | independent jpeg group(?: s)? software
ftl | 75 | freetype | freetype (?:project )?license
bzip2-1.0.6 | 75 | bzip2 | bzip2(?: and libbzip2)? license
icu | 70 | icu license | icu license
unicode-dfs | 75 | unicode | unicode (?:inc )?license agreement(?: data files and software)?
w3c | 70 | w3c software | w3c software (?:notice and |and document )?license
ncsa | 75 | illinois ncsa | university of illinois ncsa open source license
bsl-1.0 | 70 | boost software | boost software license(?: version 1 0)?
bsl-1.0 | 90 | bsl 1 0 | spdx license identifier bsl 1 0
busl-1.1 | 75 | business source | business source license(?: 1 1)?
sspl-1.0 | 75 | server side public | server side public license(?: version 1)?
elastic-2.0 | 75 | elastic license | elastic license(?: 2 0)?
polyform-noncommercial | 75 | polyform | polyform noncommercial license(?: 1 0 0)?
polyform-shield | 75 | polyform | polyform shield license(?: 1 0 0)?
polyform-small-business | 75 | polyform | polyform small business license(?: 1 0 0)?
commons-clause | 75 | commons clause | commons clause(?: license condition)?
unlicense | 70 | unlicense | (?:the )?unlicense
unlicense | 85 | public domain | this is free and unencumbered software released into the public domain
public-domain | 50 | public domain | (?:is|are) in the public domain
public-domain | 60 | public domain | (?:released|placed|dedicated) (?:in|into|to) the public domain
wtfpl | 70 | wtfpl | wtfpl
beerware | 70 | beer | beer ?ware license
fair | 75 | fair license | fair license
postgresql | 70 | postgresql licen | (?:the )?postgresql licen[cs]e
sqlite-blessing | 80 | in place of a legal | in place of a legal notice here is a blessing
ofl-1.1 | 70 | open font | (?:sil )?open font license(?: version 1 1)?
ofl-1.1 | 90 | ofl 1 1 | (?:spdx license identifier )?ofl 1 1
ubuntu-font-1.0 | 75 | ubuntu font | ubuntu font licen[cs]e(?: version 1 0)?
vera-font | 75 | bitstream vera | bitstream vera(?: fonts?)? (?:copyright|license)
blueoak-1.0.0 | 75 | blue oak | blue oak model license(?: 1 0 0)?
upl-1.0 | 75 | universal permissive | universal permissive license(?: v ?1 0)?
ms-pl | 75 | microsoft public | microsoft public license
ms-rl | 75 | microsoft reciprocal | microsoft reciprocal license
apsl-2.0 | 75 | apple public | apple public source license(?: version 2 0)?
npl-1.1 | 75 | netscape public | netscape public license(?: version 1 1)?
spl-1.0 | 75 | sun public | sun public license(?: version 1 0)?
sissl | 75 | sun industry | sun industry standards source license
qpl-1.0 | 75 | q public | q public license(?: version 1 0)?
intel | 70 | intel open source | intel open source license
nasa-1.3 | 75 | nasa open source | nasa open source agreement(?: version 1 3)?
cecill | 65 | cecill | cecill(?: license)?
cecill-b | 80 | cecill b | cecill b(?: license)?
cecill-c | 80 | cecill c | cecill c(?: license)?
mulanpsl-2.0 | 75 | mulan | mulan permissive software license(?: v2| version 2)?
lppl | 70 | latex project public | latex project public license(?: version 1 3c?)?
ecl-2.0 | 75 | educational community | educational community license(?: version 2 0)?
hpnd | 70 | historical permission | historical permission notice and disclaimer
vim | 70 | vim license | vim license
tcl | 70 | tcl tk | tcl tk license
zpl-2.1 | 75 | zope public | zope public license(?: version 2 1)?
sleepycat | 75 | sleepycat | sleepycat license
cc-by | 60 | cc by | cc by
cc-by | 65 | creative commons attribution | creative commons attribution(?: license)?
cc-by-3.0 | 80 | cc by 3 | cc by 3 0
cc-by-4.0 | 80 | cc by 4 | cc by 4 0
cc-by-4.0 | 85 | attribution 4 0 | creative commons attribution 4 0 international(?: license)?
cc-by-sa | 75 | cc by sa | cc by sa
cc-by-sa | 78 | attribution share | creative commons attribution share ?alike
cc-by-sa-3.0 | 85 | cc by sa 3 | cc by sa 3 0
cc-by-sa-4.0 | 85 | cc by sa 4 | cc by sa 4 0
cc-by-sa-4.0 | 88 | attribution share | attribution share ?alike 4 0 international
cc-by-nc | 75 | cc by nc | cc by nc
cc-by-nc | 78 | attribution non | creative commons attribution non ?commercial
cc-by-nc-4.0 | 85 | cc by nc 4 | cc by nc 4 0
cc-by-nc-sa | 80 | cc by nc sa | cc by nc sa(?: [34] 0)?
cc-by-nc-sa | 85 | attribution non | attribution non ?commercial share ?alike(?: [34] 0)?
cc-by-nc-nd | 80 | cc by nc nd | cc by nc nd(?: [34] 0)?
cc-by-nc-nd | 85 | attribution non | attribution non ?commercial no ?deriv(?:s|atives)(?: [34] 0)?
cc-by-nd | 75 | cc by nd | cc by nd(?: [34] 0)?
cc-by-nd | 80 | attribution no | creative commons attribution no ?deriv(?:s|atives)
cc0-1.0 | 75 | cc0 | cc0(?: 1 0)?(?: universal)?
cc0-1.0 | 80 | public domain dedication | creative commons (?:zero )?public domain dedication
cc | 40 | creative commons | creative commons(?: license)?
cc-by | 75 | creativecommons org licenses by | creativecommons org licenses by [1-4] [05]
cc-by-sa | 80 | creativecommons org licenses by sa | creativecommons org licenses by sa [1-4] [05]
cc-by-nc | 80 | creativecommons org licenses by nc | creativecommons org licenses by nc [1-4] [05]
cc0-1.0 | 80 | creativecommons org publicdomain | creativecommons org publicdomain zero 1 0
odbl-1.0 | 70 | open database | open database license(?: odbl)?
odc-by-1.0 | 75 | open data commons | open data commons attribution license
pddl-1.0 | 75 | open data commons | open data commons public domain dedication and license
cdla-permissive | 75 | community data | community data license agreement permissive(?: version [12] 0)?
cdla-sharing | 75 | community data | community data license agreement sharing(?: version 1 0)?
ogl-uk-3.0 | 70 | open government | open government licen[cs]e(?: v3 0| version 3 0)?
etalab-2.0 | 70 | licence ouverte | licence ouverte(?: 2 0)?
dl-de-by-2.0 | 70 | datenlizenz | datenlizenz deutschland namensnennung(?: version 2 0)?
openrail-m | 75 | openrail | (?:creativeml |bigscience )?openrail m(?: license)?
rail | 70 | responsible ai | (?:open )?responsible ai licenses?
llama | 70 | llama | llama [23](?: [123])? community license(?: agreement)?
gemma | 70 | gemma | gemma terms of use
proprietary | 45 | rights reserved | all rights reserved
proprietary | 70 | confidential | proprietary and confidential
proprietary | 75 | unauthorized copying | unauthorized copying of this file via any medium is strictly prohibited
proprietary | 60 | end user | end user license agreement
"""
