"""The built-in license catalog and a loader for additional license files."""

import itertools
import json
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    expr,
    from_json,
    inline,
    lit,
    regexp_replace,
    transform,
    unhex,
)

# SPDX ids mapped to the aliases used in license notices.
_PERMISSIVE = {
    "0BSD": ["BSD Zero Clause License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0"],
    "BSD-2-Clause": ["2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["3-Clause BSD License", "New BSD License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": ["MIT License (MIT)"],
    "Unlicense": [],
    "Zlib": [],
}
_RESTRICTIVE = {
    "AGPL-3.0": ["AGPLv3", "GNU Affero General Public License, version 3"],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-NC-ND-4.0": [],
    "CC-BY-NC-SA-4.0": [],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "EPL-2.0": ["Eclipse Public License 2.0"],
    "GPL-2.0": ["GPLv2", "GNU GPL v2", "GNU General Public License, version 2"],
    "GPL-3.0": ["GPLv3", "GNU GPL v3", "GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["LGPLv3", "GNU Lesser General Public License, version 3"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
}

# Building blocks for one-line notices, e.g. "This work is" + "licensed under" + "the" + name.
_SUBJECTS = ("", "This work is", "This project is", "This file is", "This software is")
_VERBS = ("licensed under", "released under", "distributed under", "available under")
_ARTICLES = ("", "a", "the", "the terms of the")

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def _literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from a JSON literal to avoid starting Python workers."""
    rows_array = from_json(lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(inline(rows_array))


def _build_catalog(licenses: DataFrame, content: Column) -> DataFrame:
    is_permissive = col("license").isin(*_PERMISSIVE).alias("permissive")
    return licenses.select("license", is_permissive, content)


def _read_short_text(spdx_id: str) -> str | None:
    file = resources.files(__package__) / "license_texts" / f"{spdx_id}.txt"
    return file.read_text(encoding="utf-8") if file.is_file() else None


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return ``license``, ``permissive`` and ``text`` for each built-in notice and short license.

    Short license texts are included both with and without a title.
    """
    rows = [
        {
            "license": spdx,
            "names": [spdx, f"{spdx} License", *aliases],
            "body": _read_short_text(spdx),
        }
        for spdx, aliases in (_PERMISSIVE | _RESTRICTIVE).items()
    ]
    licenses = _literal_df(
        spark, rows, "license: string, names: array<string>, body: string"
    )
    licenses = licenses.withColumn("name", explode("names"))
    prefixes = lit(list(map(" ".join, itertools.product(_SUBJECTS, _VERBS, _ARTICLES))))
    variants = concat(
        transform(prefixes, lambda prefix: concat_ws(" ", prefix, "name")),
        expr("array('SPDX-License-Identifier: ' || license)"),
        expr(
            r"array_compact(array(body, name || '\n' || body, 'The ' || name || '\n' || body))"
        ),
    )
    rights_reserved = spark.range(1).select(
        lit(ALL_RIGHTS_RESERVED), lit("All rights reserved")
    )
    texts = licenses.select("license", explode(variants).alias("text")).union(
        rights_reserved
    )
    return _build_catalog(texts, col("text"))


def long_license_digests(spark: SparkSession) -> DataFrame:
    """Return ``license``, ``permissive`` and ``digest`` for license texts too long to bundle."""
    listing = (resources.files(__package__) / "license_digests.txt").read_text(
        encoding="utf-8"
    )
    entries = [
        line.split() for line in listing.splitlines() if not line.startswith("#")
    ]
    rows = [{"digest": digest, "license": spdx_id} for digest, spdx_id, *_ in entries]
    digests = _literal_df(spark, rows, "digest: string, license: string")
    return _build_catalog(digests, unhex("digest").alias("digest"))


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read a catalog from a folder of full texts named by SPDX id, such as ``Apache-2.0.txt``."""
    spdx_id = regexp_replace("_metadata.file_name", r"\.txt$", "").alias("license")
    files = spark.read.text(folder, wholetext=True).select(spdx_id, "value")
    return _build_catalog(files, col("value").alias("text"))
