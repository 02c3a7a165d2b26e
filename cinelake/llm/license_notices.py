"""Default notice templates for common licenses. Callers can supply their own templates instead."""

# Standard names, URLs and notice text of public licenses, keyed by SPDX-style identifier.
NOTICES = {
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "under the Apache License 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "under the BSD License",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "GFDL": ["GNU Free Documentation License"],
    "CC0-1.0": ["CC0 1.0 Universal", "creativecommons.org/publicdomain/zero/1.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
    "All-Rights-Reserved": ["All rights reserved"],
}

# Title and version of each GNU license.
_GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}

# The Creative Commons conditions, their valid combinations, and the versions in common use.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")


def standard_notices() -> list[tuple[str, str]]:
    """Return the default templates as (license id, notice text) pairs."""
    notices = [
        (license_id, text) for license_id, texts in NOTICES.items() for text in texts
    ]
    for license_id, (title, version) in _GNU.items():
        fsf_clause = "as published by the Free Software Foundation, either"
        notices.append((license_id, f"GNU {title}, version {version}"))
        notices.append(
            (license_id, f"GNU {title} {fsf_clause} version {version} of the License")
        )
    for kind in _CC_KINDS:
        conditions = "-".join(_CC_CONDITIONS[code] for code in kind.split("-"))
        for version in _CC_VERSIONS:
            formats = (
                "CC {0} {2}",
                "Creative Commons {1} {2}",
                "creativecommons.org/licenses/{0}/{2}",
            )
            license_id = f"CC-{kind}-{version}"
            notices += [
                (license_id, fmt.format(kind, conditions, version)) for fmt in formats
            ]
    license_ids = dict.fromkeys(license_id for license_id, _ in notices)
    return notices + [
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in license_ids
    ]
