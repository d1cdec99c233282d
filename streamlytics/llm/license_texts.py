"""License wordings to look for: notices and whole texts with their optional and replaceable parts.

The markup follows that of public license lists: ``<<beginOptional>>`` and ``<<endOptional>>``
enclose wording that may be missing, ``<<var;name=...;words=0-20>>`` stands for any words, as many
as it says, and ``<<var;name=...;match=a|b>>`` for one of several wordings. Case, punctuation and
line breaks don't count.
"""

HOLDER = "<<var;name=holder;words=0-20>>"

MIT = f"""<<beginOptional>>The MIT License<<endOptional>> <<beginOptional>>MIT License<<endOptional>>
<<beginOptional>>Copyright {HOLDER}<<endOptional>>
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice <<beginOptional>>(including the next
paragraph)<<endOptional>> shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL <<var;name=parties;words=1-20>> BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = f"""<<beginOptional>>ISC License<<endOptional>> <<beginOptional>>Copyright {HOLDER}<<endOptional>>
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND <<var;name=author;words=1-20>> DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL <<var;name=author;words=1-20>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 <<beginOptional>>(the
"License")<<endOptional>> <<beginOptional>>; you may not use <<var;name=work;words=1-10>> except in
compliance with the License<<endOptional>>"""

GPL_NOTICE = """under the terms of the GNU <<beginOptional>>Lesser<<endOptional>>
<<beginOptional>>Affero<<endOptional>> General Public License as published by the Free Software
Foundation"""

BSD = f"""<<beginOptional>>Copyright {HOLDER}<<endOptional>>
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:"""

CC_VERSION = "<<var;name=version;match=1.0|2.0|2.5|3.0|4.0>>"

# Label and wording; a label may have several.
WORDINGS = [
    ("mit", MIT),
    ("mit", "<<var;name=verb;match=licensed|released|distributed|available>> under the <<beginOptional>>terms of the<<endOptional>> MIT License"),
    ("isc", ISC),
    ("bsd", BSD),
    ("apache-2.0", APACHE_NOTICE),
    ("gpl", GPL_NOTICE),
    ("gpl-2.0", "licensed under the GNU General Public License <<beginOptional>>GPL<<endOptional>> version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License <<beginOptional>>GPL<<endOptional>> version 3"),
    ("cc0", "licensed under CC0"),
    ("cc-by", f"licensed under CC BY {CC_VERSION}"),
    ("cc-by-sa", f"licensed under CC BY-SA {CC_VERSION}"),
    ("cc-by-nd", f"licensed under CC BY-ND {CC_VERSION}"),
    ("cc-by-nc", f"licensed under CC BY-NC {CC_VERSION}"),
    ("cc-by-nc-sa", f"licensed under CC BY-NC-SA {CC_VERSION}"),
    ("cc-by-nc-nd", f"licensed under CC BY-NC-ND {CC_VERSION}"),
]
# Label and a phrase that names the license without granting anything.
PHRASES = [("mit", "MIT License"), ("apache", "Apache License"), ("gpl", "General Public License")]
