"""Licence scan: known licence sentences first, then licences as sequences of them.

A text is normalised so that line breaks, comment signs and case don't matter,
and known licence sentences are looked up in it.  The identifiers found, in text
order, are matched against an ordered list of rules; the longest wording comes
first, and a matched sequence is used up, so a three-clause licence isn't also
reported as its two-clause form.  SPDX lines name their licences themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import read_table

#: Stands before a licence that a text names after "License:" or as one of several.
_AS = "licensed as "
_UNDER = rf"(?:(?:under|subject to) (?:the terms of )?(?:the |an? )?|{_AS})"
_SHORT = rf"(?:{_AS}|licensed under (?:the )?)"  # here a short name is enough
_GNU = r"gnu (?:(?:lesser|library|affero) )?general public licen[sc]e"
#: First words of licence names.
_NAMES = r"(?:mit|expat|apache|gnu|a?gpl|lgpl|bsd|[23][ -]clause|mozilla|mpl|eclipse|epl|isc|cc|cc0|creative)(?![a-z])|a?l?gplv?[23]"
_BSD3 = "(?:bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd)"
_BSD2 = "(?:bsd 2 clause|(?:2|two) clause bsd|simplified bsd)"


def _gnu(kind: str, version: str, dated: str) -> str:
    """A notice under a GNU licence, or the heading of the licence itself."""
    name = f"gnu {kind}general public licen[sc]e "
    return f"(?:{_UNDER}{name}(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?{version}|{name}version {version} {dated})"


def _gpl(short: str, version: str) -> str:
    """A GNU licence by its short name, as in GPLv3."""
    return rf"(?:{_UNDER}(?:gnu )?|gnu ){short} ?(?:version |v ?)?{version}"


#: Parts of the Creative Commons licences after "CC", and what they are in full.
CREATIVE_COMMONS = {
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?(?:s|works| works)",
    "by-nc": "attribution non ?commercial",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?(?:s|works| works)",
    "by": "attribution",
}


def _cc(short: str, long: str) -> str:
    """A Creative Commons licence with its version; groups 1 and 2 hold the version."""
    name = f"(?:cc {short.replace('-', ' ')}|creative commons {long})(?: licen[sc]e)?"
    return f"(?:{_UNDER})?{name} (?:version |v ?)?([1-4]) ([05])(?: international| unported| generic)?(?: public)?(?: licen[sc]e)?"


#: Pattern of a normalised licence sentence, or of the part that tells it -> identifier,
#: where $1 and $2 stand for what the pattern's groups hold.
#: Tried in this order.  A sentence end is ``|``.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "mit-warranty",
    f"(?:{_UNDER}(?:mit|expat) licen[sc]e|{_SHORT}(?:mit|expat))": "mit-named",
    r"(?<=\| )(?:the )?mit license(?: mit)?(?= \|)": "mit-title",
    f"{_UNDER}apache licen[sc]e (?:version |v ?)?2(?: 0)?(?: the license)?": "apache2-named",
    f"(?:{_UNDER}apache 2(?: 0)? licen[sc]e|{_SHORT}apache (?:version |v ?)?2(?: 0)?)": "apache2-named",
    "apache license version 2 0 january 2004": "apache2-named",
    "you may not use this (?:file|software|work) except in compliance with the license": "apache2-compliance",
    "you may obtain a copy of the license at": "apache2-copy",
    "software distributed under the license is distributed on an as is basis": "apache2-basis",
    "see the license for the specific language governing permissions and limitations under the license": "apache2-limits",
    _gnu("affero ", "3(?: 0)?", "19 november 2007"): "agpl3-named",
    _gnu("lesser ", "3(?: 0)?", "29 june 2007"): "lgpl3-named",
    _gnu("lesser ", "2 1", "february 1999"): "lgpl21-named",
    _gnu("(?:library|lesser) ", "2(?: 0)?", "june 1991"): "lgpl2-named",
    _gnu("", "3(?: 0)?", "29 june 2007"): "gpl3-named",
    _gnu("", "2(?: 0)?", "june 1991"): "gpl2-named",
    _gpl("agpl", "3(?: 0)?"): "agpl3-named",
    _gpl("lgpl", "3(?: 0)?"): "lgpl3-named",
    _gpl("lgpl", "2 1"): "lgpl21-named",
    _gpl("lgpl", "2(?: 0)?"): "lgpl2-named",
    _gpl("gpl", "3(?: 0)?"): "gpl3-named",
    _gpl("gpl", "2(?: 0)?"): "gpl2-named",
    f"{_UNDER}(?:gnu affero general public licen[sc]e|(?:gnu )?agpl)": "agpl-named",
    f"{_UNDER}(?:gnu (?:lesser|library) general public licen[sc]e|(?:gnu )?lgpl)": "lgpl-named",
    f"{_UNDER}(?:gnu general public licen[sc]e|(?:gnu )?gpl)": "gpl-named",
    f"see the {_GNU} for more details": "gnu-details",
    f"you should have received a copy of the {_GNU}": "gnu-copy",
    f"{_UNDER}(?:mpl|mozilla public licen[sc]e) ?(?:version |v ?)?2 0": "mpl2-named",
    "mozilla public license version 2 0(?= \\|)": "mpl2-named",
    f"{_UNDER}(?:epl|eclipse public licen[sc]e) ?(?:version |v ?)?2 0": "epl2-named",
    "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted(?= \\|)": "0bsd-grant",
    f"(?:{_UNDER}isc licen[sc]e|{_SHORT}isc)": "isc-named",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license": "boost-grant",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely": "zlib-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    **{_cc(short, long): f"cc-{short}-$1-$2" for short, long in CREATIVE_COMMONS.items()},
    f"{_UNDER}(?:cc0|creative commons zero)(?: 1 0)?(?: universal)?(?: licen[sc]e)?": "cc0-named",
    f"{_UNDER}{_BSD3}(?: licen[sc]e)?": "named-bsd3",
    f"{_UNDER}{_BSD2}(?: licen[sc]e)?": "named-bsd2",
    f"(?:{_UNDER}bsd licen[sc]e|{_SHORT}bsd)": "named-bsd",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of [a-z0-9 ]{1,100} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement",
    "spdx license identifier": "spdx",
    "all rights reserved": "reserved",
}

#: Licence and the sentence identifiers that make it up, tried in this order.
RULES = (
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorsement"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary"),
    ("BSD-3-Clause", "named-bsd3"),
    ("BSD-2-Clause", "named-bsd2"),
    ("BSD", "named-bsd"),
    ("MIT", "mit-grant mit-notice mit-warranty"),
    ("MIT", "mit-named"),
    ("MIT", "mit-title"),
    ("Apache-2.0", "apache2-named apache2-compliance"),
    ("Apache-2.0", "apache2-named"),
    ("AGPL-3.0", "agpl3-named"),
    ("LGPL-3.0", "lgpl3-named"),
    ("LGPL-2.1", "lgpl21-named"),
    ("LGPL-2.0", "lgpl2-named"),
    ("GPL-3.0", "gpl3-named"),
    ("GPL-2.0", "gpl2-named"),
    ("AGPL", "agpl-named"),
    ("LGPL", "lgpl-named"),
    ("GPL", "gpl-named"),
    ("MPL-2.0", "mpl2-named"),
    ("EPL-2.0", "epl2-named"),
    ("ISC", "isc-grant"),
    ("ISC", "isc-named"),
    ("0BSD", "0bsd-grant"),
    ("BSL-1.0", "boost-grant"),
    ("Zlib", "zlib-grant"),
    ("Unlicense", "unlicense-grant"),
    *((f"CC-{short.upper()}-{version}", f"cc-{short}-{version.replace('.', '-')}") for short in CREATIVE_COMMONS for version in ("4.0", "3.0", "2.5", "2.0", "1.0")),
    ("CC0-1.0", "cc0-named"),
    ("All rights reserved", "reserved"),
)
#: Reported only where the text names no version or form of them.
WITHOUT_VERSION = ("AGPL", "LGPL", "GPL", "BSD")

#: Every known sentence has one of these; texts without any are not cut up.
HINT = r"(?i)licen[sc]e|rights\s+reserved|permission|redistribut|warrant|unencumbered|creative\s+commons|\bcc[\s-]+by|\bcc0|\b[al]?gpl|under\s+(?:the\s+)?bsd"

_SPDX_ID = r"[A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?"
_SPDX = rf"(?i)SPDX-License-Identifier:[ \t]*(\(*{_SPDX_ID}\)*(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(*{_SPDX_ID}\)*)*)"


def _sentences(text: str) -> Column:
    """Normalised sentences that may speak of a licence; they end at a full stop or a blank line, not at a line's end."""
    without_links = F.regexp_replace(F.regexp_replace(F.lower(text), _SPDX, "spdx-license-identifier"), r"https?://[^\s<>\"')]*[^\s<>\"').,;]", " ")
    named = F.regexp_replace(without_links, rf"\blicen[sc]e[\"']?\s*[:=]\s*[\"'(\[]*(?={_NAMES})", f" {_AS}")
    ends = F.regexp_replace(named, r"(?<!\bv)[.!?]+(?=[\s\"')]|$)|\n[\s#*/;%-]*\n", "|")
    plain = F.regexp_replace(F.regexp_replace(ends, r"[^a-z0-9|]+", " "), r" ?\| ?", "|")
    return F.filter(F.split(plain, r"\|"), lambda s: s.rlike(HINT + "|copyright|compliance"))


def _spdx_names(text: str) -> Column:
    """The licences that SPDX lines name, without exceptions and without the suffixes for later versions."""
    names = F.create_map(*[F.lit(x) for name in sorted({name for name, _ in RULES}) for x in (name.lower(), name)])
    lines = F.array_join(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)), " AND ")
    ids = F.regexp_extract_all(F.regexp_replace(lines, rf"(?i)\s+WITH\s+\(*{_SPDX_ID}", ""), F.lit(_SPDX_ID), F.lit(0))
    ids = F.filter(ids, lambda i: ~F.lower(i).isin("or", "and"))
    short = F.transform(ids, lambda i: F.regexp_replace(i, r"(?i)(?:-only|-or-later|\+)$", ""))
    return F.transform(short, lambda i: F.coalesce(F.try_element_at(names, F.lower(i)), i))


def license_scan(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in every text, one row per row of ``docs``.

    Returns ``doc_id``; ``sentence_ids``, the known licence sentences in text
    order; ``licenses``, the distinct licences in rule order, then others that
    SPDX lines name; ``n_unknown``, the sentences that speak of a licence but hold
    no known one.  Texts that are null, empty or without licence words give empty
    lists and 0.
    """
    none = F.array().cast("array<string>")
    hinted = F.col("text").rlike(HINT)
    docs = docs.select("doc_id", F.when(hinted, _sentences("text")).alias("sentences"), F.when(hinted, _spdx_names("text")).alias("spdx"))
    marked = F.concat(F.lit("| "), F.array_join(F.transform("sentences", lambda s: F.trim(s)), " | "), F.lit(" |"))
    marked = F.regexp_replace(marked, rf"\bnot (?:[a-z]+ )?{_UNDER}", "not under-")  # no name is found after a hyphen
    marked = F.regexp_replace(marked, rf"(?<=licen[sc]e|[0-9]|mit|bsd|gpl) (?:or|and|and or) (?:under )?(?:the )?(?={_NAMES})", f" {_AS}")
    for pattern, name in SENTENCES.items():
        marked = F.regexp_replace(marked, rf"(?<!\bnot )(?<![a-z0-9<-]){pattern}(?![a-z0-9>-])", f"<{name}>")
    docs = docs.select("doc_id", F.coalesce("spdx", none).alias("spdx"), F.coalesce(marked, F.lit("")).alias("marked"))
    docs = docs.select("*", F.regexp_extract_all("marked", F.lit("<([a-z0-9-]+)>"), F.lit(1)).alias("sentence_ids"))
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f" {ids.replace(' ', '  ')} ").alias("ids")) for name, ids in RULES])
    text = F.concat(F.lit(" "), F.array_join("sentence_ids", "  "), F.lit(" "))

    def match(state: Column, rule: Column) -> Column:
        found = state["left"].contains(rule["ids"])
        return F.struct(
            F.when(found, F.replace(state["left"], rule["ids"], F.lit("|"))).otherwise(state["left"]).alias("left"),
            F.when(found, F.concat(state["names"], F.array(rule["name"]))).otherwise(state["names"]).alias("names"),
        )

    licenses = F.aggregate(rules, F.struct(text.alias("left"), none.alias("names")), match, lambda s: s["names"])
    exact = lambda names: F.filter(names, lambda n: ~(n.isin(*WITHOUT_VERSION) & F.exists(names, lambda other: other.startswith(F.concat(n, F.lit("-"))))))
    unknown = F.filter(F.split("marked", r"\|"), lambda s: s.rlike("licen[sc]e") & ~s.contains("<"))
    docs = docs.select("*", licenses.alias("found")).withColumn("named", exact(F.col("found")))
    return docs.select("doc_id", "sentence_ids", F.array_distinct(F.concat("named", "spdx")).alias("licenses"), F.size(unknown).cast("bigint").alias("n_unknown"))


def license_scan_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licences found in every document."""
    return license_scan(read_table(spark, source_dir, "documents"))
