"""Licence recognition by sentences: known sentences become identifiers, and rules match their order.

A text is cut into sentences at blank lines and after full stops, so that a
sentence may be wrapped over several lines.  Its single lines and clauses are looked at too,
as headings and short notices often lack a full stop.  Each is normalised: lower case, punctuation and repeated white space dropped, years
and versions unified.  ``SENTENCES`` maps the normalised sentences of common
licence notices to identifiers.  ``RULES`` are tried in order on the sequence of
a document's identifiers; what a rule has matched is used up, so that a
full licence text counts once and not also as its parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelake.llm.common import mentions

_VERSION = "(?: version)?(?: v)? ?"
_LATER = "(?: of the license)?(?: or later| or any later version| or at your option any later version)(?: version)?"
_GPL = f"(?:gnu general public license|gnu gpl|gpl){_VERSION}"
_CC, _NC, _SA, _ND = "(?:cc|creative commons)(?: attribution| by)", "(?: noncommercial| non commercial| nc)", "(?: sharealike| share alike| sa)", "(?: noderivatives| noderivs| no derivatives| nd)"
_CC_END = r"(?: \d 0)?(?: international)?(?: license)?"

#: How sentences such as "licensed under the MIT License" name a licence, and the identifier of such a sentence.
NAMED: dict[str, str] = {
    "apache license(?: version)? 2 0(?: the license)?": "apache2_ref",
    "mit license": "mit_ref",
    f"{_GPL}3(?: 0)?{_LATER}": "gpl3_later_ref",
    f"{_GPL}3(?: 0)?(?: only)?": "gpl3_ref",
    f"{_GPL}2(?: 0)?{_LATER}": "gpl2_later_ref",
    f"{_GPL}2(?: 0)?(?: only)?": "gpl2_ref",
    "(?:gnu lesser general public license|gnu lgpl|lgpl).*": "lgpl_ref",
    "(?:gnu affero general public license|gnu agpl|agpl).*": "agpl_ref",
    "(?:bsd 2 clause|2 clause bsd|simplified bsd) license": "bsd2_ref",
    "(?:bsd|3 clause bsd|bsd 3 clause|new bsd) license": "bsd_ref",
    f"(?:mozilla public license|mpl){_VERSION}2 0": "mpl2_ref",
    "isc license": "isc_ref",
    "unlicense": "unlicense_ref",
    f"(?:eclipse public license|epl){_VERSION}(?:1|2) 0": "epl_ref",
    f"boost software license{_VERSION}(?:1 0)?": "boost_ref",
    f"{_CC}{_NC}{_SA}{_CC_END}": "cc_by_nc_sa",
    f"{_CC}{_NC}{_ND}{_CC_END}": "cc_by_nc_nd",
    f"{_CC}{_NC}{_CC_END}": "cc_by_nc",
    f"{_CC}{_SA}{_CC_END}": "cc_by_sa",
    f"{_CC}{_ND}{_CC_END}": "cc_by_nd",
    f"{_CC}{_CC_END}": "cc_by",
    "(?:cc0|creative commons zero).*": "cc0",
}

#: Licence names of the tag "SPDX-License-Identifier", in lower case without punctuation.
TAGGED: dict[str, str] = {
    "apache 2 0": "apache2_ref", "mit": "mit_ref", "gpl 3 0 or later": "gpl3_later_ref", "gpl 3 0(?: only)?": "gpl3_ref",
    "gpl 2 0 or later": "gpl2_later_ref", "gpl 2 0(?: only)?": "gpl2_ref", "lgpl .*": "lgpl_ref", "agpl .*": "agpl_ref",
    "bsd 2 clause": "bsd2_ref", "bsd 3 clause": "bsd_ref", "mpl 2 0": "mpl2_ref", "isc": "isc_ref", "unlicense": "unlicense_ref",
    "epl .*": "epl_ref", "bsl 1 0": "boost_ref", "cc0 1 0": "cc0", r"cc by \d 0": "cc_by", r"cc by sa \d 0": "cc_by_sa",
    r"cc by nc \d 0": "cc_by_nc", r"cc by nd \d 0": "cc_by_nd", r"cc by nc sa \d 0": "cc_by_nc_sa", r"cc by nc nd \d 0": "cc_by_nc_nd",
}

_UNDER = (
    r"(?:(?:this|the) (?:\w+ ){1,4}(?:is|are) )?(?:licensed|released|distributed|available|published) under "
    r"(?:the |a |an )?(?:terms of (?:the )?)?"
)

#: Patterns of normalised sentences, and the identifier each stands for.
SENTENCES: dict[str, str] = {
    **{f"{_UNDER}{name}(?: see .*)?": identifier for name, identifier in NAMED.items()},
    **{f"spdx license identifier {name}": identifier for name, identifier in TAGGED.items()},
    r"you may obtain a copy of the license at( https? www apache org licenses license 2 0)?": "apache2_copy",
    r"you may not use this file except in compliance with the license": "apache2_use",
    r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files .*": "mit_grant",
    r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit_notice",
    r"the software is provided as is without warranty of any kind .*": "as_is",
    r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license .* either version 3 of the license or at your option any later version": "gpl3_grant",
    r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license .* either version 2 of the license or at your option any later version": "gpl2_grant",
    r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license .*": "gpl_grant",
    r"either version 3 of the license or at your option any later version": "gpl3_later",
    r"either version 2 of the license or at your option any later version": "gpl2_later",
    r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met( .*)?": "bsd_grant",
    r"neither the name of .* may be used to endorse or promote products .*": "bsd_endorse",
    r"this source code form is subject to the terms of the mozilla public license v 2 0": "mpl2_ref",
    r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted .*": "isc_ref",
    r"this is free and unencumbered software released into the public domain": "unlicense_ref",
    r"all rights reserved": "reserved",
    r"copyright .* all rights reserved": "reserved",
}

#: Ordered rules: a pattern over the sequence of identifiers (each ends with a space), and the licence it shows.
RULES: list[tuple[str, str]] = [
    (r"mit_grant (mit_notice )?(as_is )?", "MIT"),
    # The endorsement clause belongs to the last grant before it; what stands between them stays for other rules.
    (r"bsd_grant (?=(?:(?!bsd_grant )\S+ )*?bsd_endorse )", "BSD-3-Clause"),
    (r"bsd_grant (as_is )?", "BSD-2-Clause"),
    (r"gpl3_grant (gpl3_later )?", "GPL-3.0-or-later"),
    (r"gpl2_grant (gpl2_later )?", "GPL-2.0-or-later"),
    (r"gpl_grant gpl3_later ", "GPL-3.0-or-later"),
    (r"gpl_grant gpl2_later ", "GPL-2.0-or-later"),
    (r"gpl_grant ", "GPL"),
    (r"apache2_ref (apache2_use )?(apache2_copy )?", "Apache-2.0"),
    (r"apache2_use (apache2_copy )?", "Apache-2.0"),
    (r"mit_ref (as_is )?", "MIT"),
    (r"gpl3_later_ref ", "GPL-3.0-or-later"),
    (r"gpl2_later_ref ", "GPL-2.0-or-later"),
    (r"gpl3_ref ", "GPL-3.0"),
    (r"gpl2_ref ", "GPL-2.0"),
    (r"lgpl_ref ", "LGPL"),
    (r"agpl_ref ", "AGPL"),
    (r"bsd2_ref ", "BSD-2-Clause"),
    (r"bsd_ref ", "BSD-3-Clause"),
    (r"mpl2_ref ", "MPL-2.0"),
    (r"isc_ref ", "ISC"),
    (r"unlicense_ref ", "Unlicense"),
    (r"epl_ref ", "EPL"),
    (r"boost_ref ", "BSL-1.0"),
    (r"cc_by_nc_sa ", "CC-BY-NC-SA"),
    (r"cc_by_nc_nd ", "CC-BY-NC-ND"),
    (r"cc_by_nd ", "CC-BY-ND"),
    (r"cc_by_nc ", "CC-BY-NC"),
    (r"cc_by_sa ", "CC-BY-SA"),
    (r"cc_by ", "CC-BY"),
    (r"cc0 ", "CC0-1.0"),
    (r"reserved ", "all-rights-reserved"),
]

#: Every known sentence holds one of these words, so other texts and sentences need no closer look.
#: They are looked for before punctuation is dropped, so each is a single word.
CUES = [
    "license", "licence", "permission", "permitted", "copyright", "reserved", "warranty", "redistribute", "endorse",
    "gpl", "mpl", "epl", "cc", "commons", "version", "unlicense", "unencumbered",
]

#: Ends of sentences: full stops, and lines without a letter or digit, such as blank ones within a comment.
_SENTENCE_END = r"(?<=[.!?])\s+|\n(?:[^\p{L}\p{N}\n]*\n)+"
_CLAUSE_END = r"\n+|(?<=[.;:!?])(?<!Identifier:)\s+"


def _normalised(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _identifier(sentence: Column) -> Column:
    out = F.lit(None).cast("string")
    for pattern, name in reversed(SENTENCES.items()):
        out = F.when(sentence.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(out)
    return out


def _merged(names: Column) -> Column:
    """The identifiers of a sentence's clauses, after that of the whole sentence (the first of ``names``) if none has it."""
    clauses = F.filter(F.slice(names, 2, F.size(names)), lambda s: s.isNotNull())
    return F.when(names[0].isNull() | F.coalesce(F.array_contains(clauses, names[0]), F.lit(False)), clauses).otherwise(F.concat(F.array(names[0]), clauses))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licences each document states.

    One row per input row: the id, ``sentences`` (identifiers of the licence
    sentences in text order) and ``licenses`` (distinct names, in the order of
    ``RULES``).  Both are empty for null texts and texts without a known
    sentence.  Other columns are ignored; repeated rows give repeated results.
    """
    parts = F.when(mentions(F.col(text_col), CUES), F.split(F.col(text_col), _SENTENCE_END))
    cued = F.filter(F.coalesce(parts, F.array().cast("array<string>")), lambda s: mentions(s, CUES))
    clauses = lambda s: F.concat(F.array(s), F.filter(F.split(s, _CLAUSE_END), lambda c: mentions(c, CUES)))
    names = F.transform(cued, lambda s: F.transform(F.transform(clauses(s), _normalised), _identifier))
    names = F.flatten(F.transform(names, _merged))
    # explode() makes each step a column of its own, so no step is computed more than once.
    found = docs.select(F.col(id_col), F.explode(F.array(names)).alias("sentences"))
    rest = F.concat_ws("", F.transform("sentences", lambda s: F.concat(s, F.lit(" "))))
    steps = F.aggregate(
        F.array(*[F.struct(F.lit(p).alias("rule"), F.lit(name).alias("name")) for p, name in RULES]),
        F.struct(rest.alias("rest"), F.array().cast("array<string>").alias("licenses")),
        lambda state, r: F.struct(
            F.regexp_replace(state["rest"], r["rule"], F.lit("")).alias("rest"),
            F.when(F.regexp_like(state["rest"], r["rule"]), F.concat(state["licenses"], F.array(r["name"])))
            .otherwise(state["licenses"]).alias("licenses"),
        ),
    )
    empty = F.array().cast("array<string>")
    return found.select(id_col, "sentences", F.when(F.size("sentences") > 0, F.array_distinct(steps["licenses"])).otherwise(empty).alias("licenses"))
