"""Default catalog of license texts and notices for the license scan."""

from __future__ import annotations

from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "non_commercial",
    "proprietary",
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each SPDX identifier to its category, followed by the aliases used in notices.
LICENSES = {
    "CC0-1.0": ("public_domain", "CC0", "Creative Commons Zero", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain",),
    "MIT": ("permissive",),
    "ISC": ("permissive",),
    "BSD-2-Clause": ("permissive", "2-Clause BSD", "Simplified BSD"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD", "New BSD"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "CC-BY-4.0": ("permissive", "Creative Commons Attribution 4.0 International"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    "LGPL-2.1": (
        "copyleft",
        "LGPLv2.1",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License, version 3"),
    "GPL-2.0": ("copyleft", "GPLv2", "GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "GPLv3", "GNU General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "CC-BY-NC-4.0": (
        "non_commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International",
    ),
    "CC-BY-NC-SA-4.0": ("non_commercial",),
    "CC-BY-NC-ND-4.0": ("non_commercial",),
}

# Output of `license_scan.compute_license_digests` for the published texts of the long licenses. A
# second digest matches copies that stop at "END OF TERMS AND CONDITIONS", before the appendix.
LONG_TEXT_DIGESTS = {
    "CC0-1.0": ("982e930b05041091f8768f9064644a6f44c73c335d341fef43dacb909b81004a",),
    "Apache-2.0": (
        "f60f8d2e92e99fe178d9276783a2fd857f8a3f6edf37446a099e0483cebce6d2",
        "e5973be2bfbeb124ea99d765ba259a425d123f4b33b3acb078ceb3a802d757fa",
    ),
    "MPL-2.0": ("e9af5613d12178ca32b91b2ade7529235ddbb410b0f44d3d1f6d47044bf9c363",),
    "LGPL-2.1": (
        "d38a79c70db69398e128c1a15500d58eff24b661688f94307f29c8b6d614d59c",
        "0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9",
    ),
    "LGPL-3.0": ("a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98",),
    "GPL-2.0": (
        "7583c68eb560fa9587035565eac8cd71aa855411f4756dc012b9b0c791b5ec68",
        "f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017",
    ),
    "GPL-3.0": (
        "4cbf3512a0b691bd4fb622d518113cf4fd518b613f2ed6d313325ce7b9bffba1",
        "7fcd902aa0da0d6989674f01ac9882fb3e8c4fe407ed1a8282b525465b261903",
    ),
}

# The parts of a one-sentence notice, such as "This work is licensed under the MIT License."
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
)
NOTICE_VERBS = ("licensed", "released", "distributed", "available")
NOTICE_LINKS = ("under", "under a", "under the", "under the terms of the")
NOTICE_ENDINGS = ("", "License")


def build_license_catalog(spark: SparkSession) -> DataFrame:
    """Return `license`, `category` and `text` for common licenses, file headers and notices."""
    entries = [(ALL_RIGHTS_RESERVED, "proprietary", "All rights reserved.")]
    for identifier, (category, *aliases) in LICENSES.items():
        names = (identifier, *aliases)
        sentences = product(
            NOTICE_SUBJECTS, NOTICE_VERBS, NOTICE_LINKS, names, NOTICE_ENDINGS
        )
        texts = [f"SPDX-License-Identifier: {identifier}", *map(" ".join, sentences)]
        license_file = files(__package__) / "license_texts" / f"{identifier}.txt"
        if license_file.is_file():
            titles = (
                "",
                f"{identifier} License",
                f"The {identifier} License ({identifier})",
            )
            texts += [
                f"{title}\n{license_file.read_text(encoding='utf-8')}"
                for title in titles
            ]
        entries += [(identifier, category, text) for text in texts]
    return spark.createDataFrame(
        pa.table(list(zip(*entries)), ["license", "category", "text"])
    )


def build_long_license_digests(spark: SparkSession) -> DataFrame:
    """Return `digest`, `license` and `category` for license texts stored only as digests."""
    entries = [
        (digest, identifier, LICENSES[identifier][0])
        for identifier, digests in LONG_TEXT_DIGESTS.items()
        for digest in digests
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*entries)), ["digest", "license", "category"])
    )
