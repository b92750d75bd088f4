"""Rules that recognise software and content licences in word text.

One rule a line: label | rank | keyword | pattern.  Rank 1 is an identifier, an
address or a sentence of the licence itself, rank 2 a grant ("licensed under ..."),
rank 3 a bare name.  A rule is tried only on texts that hold its keyword.  Patterns
see lower-case words with single spaces between them and match whole words, so
"Apache-2.0" reads "apache 2 0".  Of rules with the same rank and words, the first wins.
"""

RULES = r"""
mit | 1 | spdx | spdx license identifier mit
mit | 1 | opensource | opensource org licenses? mit( license)?( php| html)?
mit | 1 | free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software
mit | 1 | sublicense | use copy modify merge publish distribute sublicense and or sell copies of the software
mit | 2 | mit licen | (released|licensed|distributed|available|published) under (the )?(terms of )?(the )?mit licen[sc]e
mit | 3 | mit licen | mit licen[sc]ed?
mit | 3 | expat | expat licen[sc]e
mit-0 | 1 | spdx | spdx license identifier mit 0
mit-0 | 3 | no attribution | mit no attribution( license)?
x11 | 1 | spdx | spdx license identifier x11
x11 | 3 | x11 | (mit )?x11 licen[sc]e
apache-2.0 | 1 | spdx | spdx license identifier apache 2 0
apache-2.0 | 1 | apache org | apache org licenses license 2 0( txt| html)?
apache-2.0 | 1 | except in compliance | you may not use this file except in compliance with the license( you may obtain a copy of the license at)?
apache-2.0 | 2 | apache | (released|licensed|distributed|available|published) under (the )?(terms of )?(the )?apache( software)?( license| licence)?( version| v)? ?2( 0)?
apache-2.0 | 3 | apache | apache( software)?( license| licence)?( version| v)? ?2( 0)?
apache-1.1 | 1 | spdx | spdx license identifier apache 1 1
apache-1.1 | 3 | apache | apache( software)? licen[sc]e( version| v)? ?1 1
apache-1.0 | 3 | apache | apache( software)? licen[sc]e( version| v)? ?1 0
apache | 3 | apache | apache( software)? licen[sc]e
gpl-1.0 | 1 | spdx | spdx license identifier gpl 1 0( only| or later)?
gpl-1.0 | 3 | public licen | gnu general public licen[sc]e( version| v) ?1( 0)?
gpl-2.0 | 1 | spdx | spdx license identifier gpl 2 0( only)?
gpl-2.0 | 1 | gnu org | gnu org licenses( old licenses)? gpl 2 0( txt| html)?
gpl-2.0 | 2 | general public | under the (terms of the )?gnu general public licen[sc]e( as published by the free software foundation)?( version| v) ?2( 0)?( only)?
gpl-2.0 | 3 | general public | (gnu )?general public licen[sc]e( version| v) ?2( 0)?
gpl-2.0 | 3 | gpl | (gnu )?gpl ?v?2( 0)?( only)?
gpl-2.0-or-later | 1 | spdx | spdx license identifier gpl 2 0 or later
gpl-2.0-or-later | 1 | any later version | general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-2.0-or-later | 3 | gpl | (gnu )?gpl ?v?2( 0)? or (later|newer)
gpl-3.0 | 1 | spdx | spdx license identifier gpl 3 0( only)?
gpl-3.0 | 1 | gnu org | gnu org licenses gpl 3 0( txt| html)?
gpl-3.0 | 2 | general public | under the (terms of the )?gnu general public licen[sc]e( as published by the free software foundation)?( version| v) ?3( 0)?( only)?
gpl-3.0 | 3 | general public | (gnu )?general public licen[sc]e( version| v) ?3( 0)?
gpl-3.0 | 3 | gpl | (gnu )?gpl ?v?3( 0)?( only)?
gpl-3.0-or-later | 1 | spdx | spdx license identifier gpl 3 0 or later
gpl-3.0-or-later | 1 | any later version | general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-3.0-or-later | 3 | gpl | (gnu )?gpl ?v?3( 0)? or (later|newer)
gpl | 1 | redistribute it | you can redistribute it and or modify it under the terms of the gnu general public license
gpl | 1 | gnu org | gnu org (licenses|copyleft) gpl( html| txt)?
gpl | 2 | general public | (released|licensed|distributed|available|published) under (the )?(terms of )?(the )?(gnu )?general public licen[sc]e
gpl | 3 | general public | (gnu )?general public licen[sc]e
gpl | 3 | gnu gpl | gnu gpl
gpl-classpath-exception | 1 | classpath | spdx license identifier gpl [23] 0( only| or later)? with classpath exception 2 0
gpl-classpath-exception | 3 | classpath | (gpl|general public licen[sc]e)( v| version)? ?[23]?( 0)? with( the)? classpath exception
lgpl-2.1 | 1 | spdx | spdx license identifier lgpl 2 1( only| or later)?
lgpl-2.1 | 1 | gnu org | gnu org licenses( old licenses)? lgpl 2 1( txt| html)?
lgpl-2.1 | 3 | lesser general | (gnu )?lesser general public licen[sc]e( version| v) ?2 1
lgpl-2.1 | 3 | lgpl | (gnu )?lgpl ?v?2 1( or later)?
lgpl-2.0 | 1 | spdx | spdx license identifier lgpl 2 0( only| or later)?
lgpl-2.0 | 3 | library general | (gnu )?library general public licen[sc]e( version 2( 0)?)?
lgpl-3.0 | 1 | spdx | spdx license identifier lgpl 3 0( only| or later)?
lgpl-3.0 | 1 | gnu org | gnu org licenses lgpl 3 0( txt| html)?
lgpl-3.0 | 3 | lesser general | (gnu )?lesser general public licen[sc]e( version| v) ?3( 0)?
lgpl-3.0 | 3 | lgpl | (gnu )?lgpl ?v?3( 0)?( or later)?
lgpl | 2 | lesser general | under (the )?(terms of )?(the )?(gnu )?lesser general public licen[sc]e
lgpl | 3 | lesser general | (gnu )?lesser general public licen[sc]e
lgpl | 3 | lgpl | (gnu )?lgpl
agpl-3.0 | 1 | spdx | spdx license identifier agpl 3 0( only| or later)?
agpl-3.0 | 1 | gnu org | gnu org licenses agpl( 3 0)?( txt| html)?
agpl-3.0 | 2 | affero | under (the )?(terms of )?(the )?(gnu )?affero general public licen[sc]e( version| v)? ?3?( 0)?
agpl-3.0 | 3 | affero | (gnu )?affero general public licen[sc]e( version| v)? ?3?( 0)?
agpl-3.0 | 3 | agpl | (gnu )?agpl ?v?3?( 0)?
gfdl | 1 | gnu org | gnu org licenses fdl( 1 [123])?( txt| html)?
gfdl | 1 | invariant | with no invariant sections( with)? no front cover texts and( with)? no back cover texts
gfdl | 3 | free documentation | (gnu )?free documentation licen[sc]e( version 1 [123])?
gfdl | 3 | gfdl | gfdl( 1 [123])?
bsd-2-clause | 1 | spdx | spdx license identifier bsd 2 clause
bsd-2-clause | 1 | opensource | opensource org licenses? bsd 2 clause
bsd-2-clause | 3 | bsd | (simplified|freebsd) bsd licen[sc]e
bsd-2-clause | 3 | bsd | (2|two) clause bsd( licen[sc]e)?
bsd-2-clause | 3 | bsd | bsd (2|two) clause( licen[sc]e)?
bsd-3-clause | 1 | spdx | spdx license identifier bsd 3 clause
bsd-3-clause | 1 | opensource | opensource org licenses? bsd 3 clause
bsd-3-clause | 1 | endorse | may be used to endorse or promote products derived from this software without specific prior written permission
bsd-3-clause | 3 | bsd | (new|modified|revised) bsd licen[sc]e
bsd-3-clause | 3 | bsd | (3|three) clause bsd( licen[sc]e)?
bsd-3-clause | 3 | bsd | bsd (3|three) clause( licen[sc]e)?
bsd-4-clause | 1 | spdx | spdx license identifier bsd 4 clause
bsd-4-clause | 1 | advertising | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-4-clause | 3 | bsd | (original|old) bsd licen[sc]e
bsd-4-clause | 3 | bsd | (bsd (4|four) clause|(4|four) clause bsd)( licen[sc]e)?
bsd-0-clause | 1 | spdx | spdx license identifier 0bsd
bsd-0-clause | 3 | bsd | (0bsd|zero clause bsd|bsd zero clause)( licen[sc]e)?
bsd | 1 | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd | 2 | bsd | (released|licensed|distributed|available|published) under (the |a )?(terms of )?(the )?bsd( style)?( licen[sc]e)?
bsd | 3 | bsd | bsd( style)? licen[sc]e
isc | 1 | spdx | spdx license identifier isc
isc | 1 | with or without fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc | 3 | isc licen | isc licen[sc]e
zlib | 1 | spdx | spdx license identifier zlib
zlib | 1 | misrepresented | the origin of this software must not be misrepresented
zlib | 3 | zlib | zlib( libpng)? licen[sc]e
libpng | 3 | libpng | libpng licen[sc]e( version 2)?
mpl-1.1 | 1 | spdx | spdx license identifier mpl 1 1
mpl-1.1 | 1 | mozilla | mozilla org mpl( 1 1)?( mpl 1 1)?( txt| html)?
mpl-1.1 | 3 | mozilla | mozilla public licen[sc]e( version| v)? ?1 [01]
mpl-2.0 | 1 | spdx | spdx license identifier mpl 2 0
mpl-2.0 | 1 | mozilla | mozilla org mpl 2 0
mpl-2.0 | 1 | mozilla | subject to the terms of the mozilla public license v ?2 0
mpl-2.0 | 3 | mozilla | mozilla public licen[sc]e( version| v)? ?2( 0)?
mpl | 3 | mozilla | mozilla public licen[sc]e
epl-1.0 | 1 | spdx | spdx license identifier epl 1 0
epl-1.0 | 1 | eclipse | eclipse org legal epl v10( html)?
epl-1.0 | 3 | eclipse | eclipse public licen[sc]e( version| v)? ?1( 0)?
epl-2.0 | 1 | spdx | spdx license identifier epl 2 0
epl-2.0 | 1 | eclipse | eclipse org legal epl (v20|2 0)( html)?
epl-2.0 | 3 | eclipse | eclipse public licen[sc]e( version| v)? ?2( 0)?
epl | 3 | eclipse | eclipse public licen[sc]e
edl-1.0 | 3 | eclipse | eclipse distribution licen[sc]e( version| v)? ?(1 0)?
cddl-1.0 | 1 | spdx | spdx license identifier cddl 1 [01]
cddl-1.0 | 3 | common development | common development and distribution licen[sc]e( version| v)? ?(1 [01])?
cddl-1.0 | 3 | cddl | cddl( v)? ?(1 [01])?
cpl-1.0 | 3 | common public | common public licen[sc]e( version| v)? ?(1 0)?
ipl-1.0 | 3 | ibm public | ibm public licen[sc]e( version| v)? ?(1 0)?
eupl-1.1 | 3 | european union public | european union public licen[sc]e( version| v)? ?1 1
eupl-1.2 | 1 | spdx | spdx license identifier eupl 1 2
eupl-1.2 | 3 | european union public | european union public licen[sc]e( version| v)? ?(1 2)?
cecill | 1 | spdx | spdx license identifier cecill (1 [01]|2 [01]|b|c)
cecill | 3 | cecill | cecill( [bc])?( v2| 2 [01])?( licen[sc]e)?
bsl-1.0 | 1 | spdx | spdx license identifier bsl 1 0
bsl-1.0 | 1 | boost org | boost org license 1 0( txt)?
bsl-1.0 | 3 | boost | boost software licen[sc]e( version| v)? ?(1 0)?
busl-1.1 | 1 | spdx | spdx license identifier busl 1 1
busl-1.1 | 3 | business source | business source licen[sc]e( version| v)? ?(1 [01])?
sspl-1.0 | 1 | spdx | spdx license identifier sspl 1 0
sspl-1.0 | 3 | server side public | server side public licen[sc]e( version| v)? ?1?
elastic-2.0 | 1 | spdx | spdx license identifier elastic 2 0
elastic-2.0 | 3 | elastic | elastic licen[sc]e( version| v)? ?(2 0|2)?
commons-clause | 1 | commons clause | commons clause license condition v ?1 0
commons-clause | 3 | commons clause | commons clause
artistic-1.0 | 3 | artistic | artistic licen[sc]e( version| v)? ?1( 0)?
artistic-2.0 | 1 | spdx | spdx license identifier artistic 2 0
artistic-2.0 | 3 | artistic | artistic licen[sc]e( version| v)? ?2( 0)?
artistic | 3 | artistic | artistic licen[sc]e
perl | 2 | terms as perl | under the same terms as perl( 5)?( itself)?
ruby | 3 | ruby | ruby s? ?licen[sc]e
php-3.01 | 1 | php net | php net license 3 0?1?( txt)?
php-3.01 | 3 | php licen | php licen[sc]e( version| v)? ?(3 01?)?
python-2.0 | 1 | spdx | spdx license identifier (python|psf) 2 0
python-2.0 | 3 | python software | python software foundation licen[sc]e( version| v)? ?2?
python-2.0 | 3 | psf | psf licen[sc]e
postgresql | 3 | postgresql | postgresql licen[sc]e
openssl | 1 | openssl | this product includes software developed by the openssl project
openssl | 3 | openssl | openssl licen[sc]e
openldap | 3 | openldap | openldap public licen[sc]e( version| v)? ?(2 8)?
wtfpl | 1 | spdx | spdx license identifier wtfpl
wtfpl | 3 | wtfpl | wtfpl( version 2)?
unlicense | 1 | spdx | spdx license identifier unlicense
unlicense | 1 | unlicense | unlicense org
unlicense | 1 | public domain | this is free and unencumbered software released into the public domain
unlicense | 3 | unlicense | the unlicense
beerware | 3 | beer | beer ?ware licen[sc]e
json | 1 | for good | the software shall be used for good not evil
json | 3 | json licen | json licen[sc]e
ncsa | 1 | spdx | spdx license identifier ncsa
ncsa | 3 | ncsa | (university of illinois )?ncsa open source licen[sc]e
upl-1.0 | 3 | universal permissive | universal permissive licen[sc]e( version| v)? ?(1 0)?
afl-3.0 | 3 | academic free | academic free licen[sc]e( version| v)? ?([123] [01])?
osl-3.0 | 3 | open software licen | open software licen[sc]e( version| v)? ?([123] [01])?
ms-pl | 1 | spdx | spdx license identifier ms pl
ms-pl | 3 | microsoft public | microsoft public licen[sc]e
ms-rl | 3 | microsoft reciprocal | microsoft reciprocal licen[sc]e
apsl-2.0 | 3 | apple public source | apple public source licen[sc]e( version| v)? ?(2 0)?
lppl | 1 | latex project | latex project org lppl( txt)?
lppl | 3 | latex project | latex project public licen[sc]e( version| v)? ?(1 3 ?[abc]?)?
ofl-1.1 | 1 | spdx | spdx license identifier ofl 1 1
ofl-1.1 | 1 | scripts sil | scripts sil org ofl
ofl-1.1 | 3 | open font | (sil )?open font licen[sc]e( version| v)? ?(1 1)?
qpl-1.0 | 3 | q public | q public licen[sc]e( version| v)? ?(1 0)?
sleepycat | 3 | sleepycat | sleepycat licen[sc]e
vim | 3 | vim licen | vim licen[sc]e
w3c | 1 | w3 org | w3 org consortium legal copyright software
w3c | 3 | w3c | w3c( software)?( notice and)? licen[sc]e
zpl-2.1 | 3 | zope | zope public licen[sc]e( version| v)? ?(2 [01])?
blueoak-1.0.0 | 3 | blue oak | blue oak model licen[sc]e( 1 0 0)?
mulan-psl-2.0 | 3 | mulan | mulan (psl|permissive software licen[sc]e)( v)? ?2?
cc0-1.0 | 1 | spdx | spdx license identifier cc0 1 0
cc0-1.0 | 1 | creativecommons | creativecommons org publicdomain zero 1 0( legalcode| deed)?
cc0-1.0 | 3 | cc0 | (creative commons )?cc0( 1 0)?( universal)?
cc-pdm-1.0 | 1 | creativecommons | creativecommons org publicdomain mark 1 0
cc-by | 1 | spdx | spdx license identifier cc by [1-4] [05]
cc-by | 1 | creativecommons | creativecommons org licenses by [1-4] [05]
cc-by | 2 | cc by | (released|licensed|distributed|available|published) under (a |the )?cc by( [1-4] [05])?
cc-by | 3 | creative commons | creative commons attribution( [1-4] [05])?( international| unported| generic)?( public)?( licen[sc]e)?
cc-by | 3 | cc by | cc by( [1-4] [05])?
cc-by-sa | 1 | spdx | spdx license identifier cc by sa [1-4] [05]
cc-by-sa | 1 | creativecommons | creativecommons org licenses by sa [1-4] [05]
cc-by-sa | 2 | cc by sa | (released|licensed|distributed|available|published) under (a |the )?cc by sa( [1-4] [05])?
cc-by-sa | 3 | creative commons | creative commons attribution share ?alike( [1-4] [05])?( international| unported| generic)?( public)?( licen[sc]e)?
cc-by-sa | 3 | cc by sa | cc by sa( [1-4] [05])?
cc-by-nc | 1 | spdx | spdx license identifier cc by nc [1-4] [05]
cc-by-nc | 1 | creativecommons | creativecommons org licenses by nc [1-4] [05]
cc-by-nc | 2 | cc by nc | (released|licensed|distributed|available|published) under (a |the )?cc by nc( [1-4] [05])?
cc-by-nc | 3 | creative commons | creative commons attribution non ?commercial( [1-4] [05])?( international| unported| generic)?( public)?( licen[sc]e)?
cc-by-nc | 3 | cc by nc | cc by nc( [1-4] [05])?
cc-by-nd | 1 | creativecommons | creativecommons org licenses by nd [1-4] [05]
cc-by-nd | 3 | creative commons | creative commons attribution no ?deriv(ative)?s?( works)?( [1-4] [05])?( international| unported)?( licen[sc]e)?
cc-by-nd | 3 | cc by nd | cc by nd( [1-4] [05])?
cc-by-nc-sa | 1 | spdx | spdx license identifier cc by nc sa [1-4] [05]
cc-by-nc-sa | 1 | creativecommons | creativecommons org licenses by nc sa [1-4] [05]
cc-by-nc-sa | 2 | cc by nc sa | (released|licensed|distributed|available|published) under (a |the )?cc by nc sa( [1-4] [05])?
cc-by-nc-sa | 3 | creative commons | creative commons attribution non ?commercial share ?alike( [1-4] [05])?( international| unported)?( licen[sc]e)?
cc-by-nc-sa | 3 | cc by nc sa | cc by nc sa( [1-4] [05])?
cc-by-nc-nd | 1 | creativecommons | creativecommons org licenses by nc nd [1-4] [05]
cc-by-nc-nd | 2 | cc by nc nd | (released|licensed|distributed|available|published) under (a |the )?cc by nc nd( [1-4] [05])?
cc-by-nc-nd | 3 | creative commons | creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( [1-4] [05])?( international| unported)?( licen[sc]e)?
cc-by-nc-nd | 3 | cc by nc nd | cc by nc nd( [1-4] [05])?
creative-commons | 2 | creative commons | under (a|the) creative commons licen[sc]e
creative-commons | 3 | creative commons | creative commons licen[sc]e
odbl-1.0 | 1 | opendatacommons | opendatacommons org licenses odbl( 1 0)?
odbl-1.0 | 3 | open database | open database licen[sc]e( odbl)?( v)? ?(1 0)?
odc-by-1.0 | 1 | opendatacommons | opendatacommons org licenses by( 1 0)?
odc-by-1.0 | 3 | open data commons | open data commons attribution licen[sc]e( v)? ?(1 0)?
pddl-1.0 | 3 | open data commons | open data commons public domain dedication and licen[sc]e
cdla | 3 | community data | community data licen[sc]e agreement( permissive| sharing)?( version| v)? ?([12] 0)?
ogl-uk | 1 | open government | contains public sector information licensed under the open government licen[sc]e( v)? ?([123] 0)?
ogl-uk | 3 | open government | open government licen[sc]e( v)? ?([123] 0)?
openrail | 3 | openrail | (bigscience |creativeml |bigcode )?openrail( m)?( licen[sc]e)?
llama | 3 | llama | llama( [234]( [0-9])?)? community licen[sc]e( agreement)?
gutenberg | 2 | gutenberg | under the terms of the project gutenberg licen[sc]e
gutenberg | 3 | gutenberg | project gutenberg( tm)? licen[sc]e
public-domain | 1 | public domain | (is|are|was|were) (hereby )?(placed|released|dedicated) (in|into|to) the public domain
public-domain | 2 | public domain | (is|are) in the public domain
no-copying | 1 | may be reproduced | no part of this (publication|book|work|document) may be reproduced( stored in a retrieval system)?
proprietary | 1 | confidential | (confidential and proprietary|proprietary and confidential)
proprietary | 1 | unauthori | unauthori[sz]ed (copying|use|reproduction|distribution) of this (file|software|document|work) (via any medium )?is (strictly )?prohibited
proprietary | 2 | end user licen | subject to( the terms of)? (an?|the|this) end user licen[sc]e agreement
proprietary | 3 | end user licen | end user licen[sc]e agreement
proprietary | 3 | rights reserved | all rights reserved
"""
