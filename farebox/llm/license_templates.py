"""License wording as templates: [words] may be absent, <name:n> stands for one to n words of any kind.

Case, punctuation and line breaks do not matter. The texts are those that the licenses' stewards
publish; names of persons and projects are replaceable, and headings are optional.
"""

_WARRANTY = """THIS SOFTWARE IS PROVIDED BY <holder:30> AS IS AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO,
THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <holder:30>
BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [1.] Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. [2.] Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""

#: Template of each label. Labels are SPDX identifiers where there is one.
TEMPLATES = {
    "agpl-3.0": "licensed under [the terms of] the GNU Affero General Public License [as published by the Free Software Foundation], [either] version 3",
    "apache-2.0": "licensed under the Apache License, Version 2.0",
    "bsd-2-clause": f"{_BSD_2} {_WARRANTY}",
    "bsd-3-clause": f"""{_BSD_2} [3.] Neither the name of <holder:30> nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission. {_WARRANTY}""",
    "cc-by-4.0": "licensed under [a] CC BY 4.0",
    "cc-by-nc-4.0": "licensed under [a] CC BY-NC 4.0",
    "cc-by-sa-4.0": "licensed under [a] CC BY-SA 4.0",
    "gpl-2.0": "licensed under [the terms of] the GNU General Public License [as published by the Free Software Foundation], [either] version 2",
    "gpl-3.0": "licensed under [the terms of] the GNU General Public License [as published by the Free Software Foundation], [either] version 3",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED AS IS
        AND <holder:30> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS. IN NO EVENT SHALL <holder:30> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
        WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
        ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use,
        copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
        [(including the next paragraph)] shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED
        AS IS, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR
        A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL <holder:30> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
        IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
        THE SOFTWARE.""",
    "mit-notice": "released under the [terms of the] MIT License",
}
