"""License notice detection using only DataFrame operations.

Known phrases are matched exactly. Notices with slightly different wording are detected by an exact
set-similarity join between text blocks and templates (Xiao et al., 2008). Tokens are word n-grams
(bigrams by default), ordered by corpus frequency. Prefix, length and positional filters prune the
candidate pairs before verification.
"""

import math
import re
import string
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    zeroifnull,
)

from tablecraft.functions.columns import column, nested_literal
from tablecraft.llm.scratch import Scratch
from tablecraft.sources.tables import create_literal_table

# Exact-match phrases, mapped to license labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# GNU licenses by name and version, and Creative Commons licenses by short and long name.
_GNU_LICENSES = {
    ("General", "2"): "gpl-2",
    ("General", "3"): "gpl-3",
    ("Library General", "2"): "lgpl",
    ("Lesser General", "2.1"): "lgpl",
    ("Lesser General", "3"): "lgpl",
    ("Affero General", "3"): "agpl",
}
_GNU_NOTICE_TEMPLATES = (
    "GNU {0} Public License, version {1}",
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License"
    " as published by the Free Software Foundation, either version {1} of the License",
)
_CREATIVE_COMMONS = {
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Grant clauses and common short notices of public licenses, mapped to license labels.
TEMPLATES = {
    "Released under the MIT License": "mit",
    "SPDX-License-Identifier: MIT": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction': "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "SPDX-License-Identifier: Apache-2.0": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
    " that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
    " granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "This is free and unencumbered software released into the public domain": "unlicense",
    **{
        notice.format(*args): label
        for args, label in _GNU_LICENSES.items()
        for notice in _GNU_NOTICE_TEMPLATES
    },
    "under version 2 of the GNU General Public License": "gpl-2",
    "under version 3 of the GNU General Public License": "gpl-3",
    **{f"CC {code}": f"cc-{code.lower()}" for code in _CREATIVE_COMMONS},
    **{
        f"Creative Commons {name}": f"cc-{code.lower()}"
        for code, name in _CREATIVE_COMMONS.items()
    },
    "CC0 1.0 Universal": "cc0",
    "All rights reserved": "all-rights-reserved",
}
TOKEN_WORDS = 2
# A match is suppressed if a better match in the same block covers at least this fraction of its template's tokens.
RELATED_OVERLAP_RATIO = 0.75
THRESHOLD = 0.9
# The template index is broadcast, so cap its size at about 32 MB.
MAX_INDEXED_TOKENS = 8_000_000

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Blocks end at a blank line or a line that ends a sentence, so line-wrapped sentences are not split.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*\n)"


@dataclass(frozen=True)
class LicenseScan:
    """Results of a single pass over the documents. ``matches`` and ``report`` do not reread the source text."""

    documents: DataFrame
    key: str
    templates: Mapping[str, str]
    # Rank of each template token, in ascending order of the number of corpus blocks that contain it.
    ranks: Mapping[str, int]
    token_words: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        phrases: Mapping[str, str] = PHRASES,
        templates: Mapping[str, str] = TEMPLATES,
        key: str = "doc_id",
        token_words: int = TOKEN_WORDS,
    ) -> "LicenseScan":
        """Scan the full ``text`` of each document. ``phrases`` and ``templates`` map notice text to labels.

        Words are runs of letters and digits. All non-ASCII characters count as letters, and only A-Z
        are lowercased. Null text is treated as empty. Rows are scanned independently, even if their keys
        are null or duplicated. Other columns are ignored, and empty input produces an empty result.
        """
        template_tokens = {
            template: _tokenize_template(template, token_words)
            for template in templates
        }
        if not (
            phrases
            and templates
            and all(map(_tokenize_template, phrases))
            and all(template_tokens.values())
        ):
            raise ValueError(
                f"give phrases and templates, with a word in each and {token_words} in a template"
            )
        vocabulary = sorted(
            {token for tokens in template_tokens.values() for token in tokens}
        )
        first_words = sorted({token.partition(" ")[0] for token in vocabulary})
        lower_text = translate(
            coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
        )
        blocks = transform(
            split(lower_text, BLOCK_END_PATTERN),
            lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0),
        )

        def extract_known_tokens(words: Column) -> Column:
            """Return a block's distinct tokens that appear in a template, since only those affect containment."""

            def build_ngram(word: Column, index: Column) -> Column:
                return when(
                    word.isin(first_words),
                    array_join(F.slice(words, index + 1, token_words), " "),
                )

            return array_distinct(
                F.filter(
                    transform(words, build_ngram), lambda ngram: ngram.isin(vocabulary)
                )
            )

        token_sets = transform("blocks", extract_known_tokens)
        documents = Scratch.lasting(docs.sparkSession).store(
            docs.select(column(key).alias("key"), blocks.alias("blocks"))
            .withColumn("words", flatten("blocks"))
            .select(
                monotonically_increasing_id().alias("row"),
                "key",
                size("words").cast("long").alias("n_words"),
                concat(
                    *(
                        _find_phrase_occurrences(col("words"), *phrase)
                        for phrase in phrases.items()
                    )
                ).alias("places"),
                token_sets.alias("token_sets"),
            )
        )
        token_counts = dict(
            documents.select(explode(flatten("token_sets")))
            .groupBy("col")
            .count()
            .collect()
        )
        sorted_tokens = sorted(vocabulary, key=lambda token: token_counts.get(token, 0))
        return cls(
            documents,
            key,
            templates,
            {token: rank for rank, token in enumerate(sorted_tokens)},
            token_words,
        )

    def matches(self, threshold: float = THRESHOLD) -> DataFrame:
        """Find blocks that contain at least a ``threshold`` fraction of a template's distinct tokens.

        Returns the key, zero-based ``block`` index, ``template``, ``label`` and ``containment``.
        """
        return (
            self._matches(threshold)
            .drop("row", "wanted")
            .withColumnRenamed("key", self.key)
        )

    def report(self, threshold: float = THRESHOLD) -> DataFrame:
        """Return one row per document, with its key and the following columns.

        - ``n_words``: word count
        - ``n_base``: number of exact phrase matches
        - ``first_word``, ``last_word``: zero-based start offsets of the first and last phrase match, or null
        - ``base_labels``: distinct phrase labels, sorted and comma-separated
        - ``labels``: phrase and template labels in the same format. When related templates match the same
          block, only the best by containment and then length counts, so similar licenses are not confused
        - ``score``: 1 if a phrase matches, otherwise the highest template containment, or 0 with no match
        """
        block_matches = collect_list(struct("containment", "wanted", "label")).alias(
            "found"
        )
        by_block = (
            self._matches(threshold)
            .repartition("row")
            .groupBy("row", "block")
            .agg(block_matches)
        )
        best_matches = F.filter(
            "found",
            lambda match: ~exists("found", lambda other: _supersedes(other, match)),
        )
        matched = by_block.select("row", inline(best_matches)).groupBy("row")
        matched = matched.agg(
            collect_set("label").alias("matched"),
            F.max("containment").alias("containment"),
        )
        base_labels = col("places.label")
        starts = col("places.start")
        return self.documents.join(matched, "row", "left").select(
            col("key").alias(self.key),
            "n_words",
            size("places").cast("long").alias("n_base"),
            array_min(starts).cast("long").alias("first_word"),
            array_max(starts).cast("long").alias("last_word"),
            _listed(base_labels).alias("base_labels"),
            _listed(concat(base_labels, coalesce("matched", array()))).alias("labels"),
            when(size("places") > 0, 1.0)
            .otherwise(zeroifnull("containment"))
            .alias("score"),
        )

    def _matches(self, threshold: float) -> DataFrame:
        prefixes = self._template_prefixes(threshold)
        prefix_index = create_literal_table(
            self.documents.sparkSession,
            prefixes,
            "template string, label string, wanted array<int>, needed int, rank int, position int",
        )
        min_overlap = min(entry["needed"] for entry in prefixes)
        indexed_ranks = {entry["rank"] for entry in prefixes}
        prefix_tokens = [
            token for token, rank in self.ranks.items() if rank in indexed_ranks
        ]
        ranks = nested_literal(dict(self.ranks), "map<string,int>")
        num_tokens = size("held")
        probes = (
            self.documents.select(
                "row", "key", posexplode("token_sets").alias("block", "tokens")
            )
            .filter(
                (size("tokens") >= min_overlap)
                & exists("tokens", lambda token: token.isin(prefix_tokens))
            )
            .withColumn(
                "held", sort_array(transform("tokens", lambda token: ranks[token]))
            )
            .select(
                "*",
                posexplode(F.slice("held", 1, num_tokens - min_overlap + 1)).alias(
                    "offset", "rank"
                ),
            )
        )
        length_filter = num_tokens >= col("needed")
        position_filter = least(
            num_tokens - col("offset"), size("wanted") - col("position")
        ) >= col("needed")
        common_tokens = array_intersect("held", "wanted")
        containment = size(common_tokens) / size("wanted")
        # A pair can join on several tokens. Deduplicate by keeping only the row for its rarest common token.
        is_match = (array_min(common_tokens) == col("rank")) & (
            size(common_tokens) >= col("needed")
        )
        return (
            probes.join(broadcast(prefix_index), "rank")
            .filter(length_filter & position_filter & is_match)
            .select(
                "row",
                "key",
                "block",
                "template",
                "label",
                containment.alias("containment"),
                "wanted",
            )
        )

    def _template_prefixes(self, threshold: float) -> list[dict]:
        """Build index entries for each template's rarest tokens. A matching block must contain at least one."""
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        entries = []
        for template, label in self.templates.items():
            token_ranks = sorted(
                {
                    self.ranks[token]
                    for token in _tokenize_template(template, self.token_words)
                }
            )
            min_overlap = math.ceil(Fraction(str(threshold)) * len(token_ranks))
            metadata = {
                "template": template,
                "label": label,
                "wanted": token_ranks,
                "needed": min_overlap,
            }
            prefix = token_ranks[: len(token_ranks) - min_overlap + 1]
            entries += [
                metadata | {"rank": rank, "position": position}
                for position, rank in enumerate(prefix)
            ]
        if (
            sum(len(entry["wanted"]) + len(entry["template"]) // 4 for entry in entries)
            > MAX_INDEXED_TOKENS
        ):
            raise ValueError(
                "the templates are too large to broadcast; scan for a part of them at a time"
            )
        return entries


def _tokenize_template(wording: str, token_words: int = 1) -> list[str]:
    words = re.findall(WORD_PATTERN, wording.encode().lower().decode())
    return [
        " ".join(words[start : start + token_words])
        for start in range(len(words) - token_words + 1)
    ]


def _supersedes(candidate: Column, other: Column) -> Column:
    sort_keys = [
        struct(match["containment"], size(match["wanted"]))
        for match in (candidate, other)
    ]
    overlap = size(array_intersect(candidate["wanted"], other["wanted"]))
    return (sort_keys[0] > sort_keys[1]) & (
        overlap >= RELATED_OVERLAP_RATIO * size(other["wanted"])
    )


def _listed(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def _find_phrase_occurrences(words: Column, phrase: str, label: str) -> Column:
    """Return the ``start`` and ``label`` of each phrase occurrence. A cheap pre-filter skips most documents."""
    tokens = _tokenize_template(phrase)
    has_all_tokens = reduce(
        and_,
        (
            array_contains(words, token)
            for token in sorted(tokens, key=len, reverse=True)
        ),
    )
    starts = F.filter(
        sequence(lit(0), size(words) - 1),
        lambda start: reduce(
            and_,
            (
                get(words, start + offset) == token
                for offset, token in enumerate(tokens)
            ),
        ),
    )
    starts = when(has_all_tokens, starts).otherwise(array())
    return transform(
        starts, lambda start: struct(start.alias("start"), lit(label).alias("label"))
    )
