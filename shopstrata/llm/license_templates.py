"""Templates for detecting common licenses: standard notices, and the title or opening of each license text."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference ``text`` that identifies a ``license``. Licenses are named by SPDX id where one exists."""

    license: str
    category: str
    text: str


def _notice_templates(
    license_id: str, category: str, *names: str
) -> list[LicenseTemplate]:
    prefixes = ("Licensed under", "Released under", "Distributed under", "terms of")
    texts = [f"{prefix} {name}" for name in names for prefix in prefixes] + [
        f"SPDX-License-Identifier: {license_id}"
    ]
    # Skip single-word names, for which "under <name>" is too short to form a shingle.
    texts += [f"under {name}" for name in names if " " in name]
    return [LicenseTemplate(license_id, category, text) for text in texts]


def _gnu_templates(
    short_name: str, name: str, version: str, date: str
) -> list[LicenseTemplate]:
    license_id = f"{short_name}-{float(version)}"
    header = f"under the terms of the {name} as published by the Free Software Foundation, either version {version}"
    names = (f"the {name}, version {version}", f"the {name} v{version}")
    texts = (f"{header} of the License", f"{name} Version {version}, {date}")
    return [
        *_notice_templates(license_id, "copyleft", *names),
        *(LicenseTemplate(license_id, "copyleft", text) for text in texts),
    ]


def _creative_commons_templates(
    code: str, name: str, category: str
) -> list[LicenseTemplate]:
    templates = []
    for version, edition in (("3.0", "Unported"), ("4.0", "International")):
        license_id = f"CC-{code}-{version}"
        templates += _notice_templates(
            license_id,
            category,
            f"CC {code} {version}",
            f"a Creative Commons {name} {version}",
        )
        title = name.replace("NoDerivatives", "NoDerivs") if version == "3.0" else name
        templates.append(
            LicenseTemplate(license_id, category, f"{title} {version} {edition}")
        )
    return templates


_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
    notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.
"""
_BSD_ENDORSEMENT = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.
"""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software
"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies.
"""
_APACHE_GRANT = """
    each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable
    copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and
    distribute the Work and such Derivative Works in Source or Object form.
"""
_CC0_WAIVER = """
    Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of
    Affirmer's Copyright and Related Rights and associated claims and causes of action
"""

COMMON_LICENSES = (
    *_notice_templates("MIT", "permissive", "the MIT License"),
    LicenseTemplate("MIT", "permissive", _MIT_GRANT),
    *_notice_templates("ISC", "permissive", "the ISC License"),
    LicenseTemplate("ISC", "permissive", _ISC_GRANT),
    *_notice_templates(
        "Apache-2.0",
        "permissive",
        "the Apache License, Version 2.0",
        "the Apache 2.0 License",
    ),
    LicenseTemplate(
        "Apache-2.0", "permissive", "Apache License Version 2.0, January 2004"
    ),
    LicenseTemplate("Apache-2.0", "permissive", _APACHE_GRANT),
    *_notice_templates("BSD-2-Clause", "permissive", "the BSD 2-Clause License"),
    LicenseTemplate("BSD-2-Clause", "permissive", _BSD_CONDITIONS),
    *_notice_templates("BSD-3-Clause", "permissive", "the BSD 3-Clause License"),
    LicenseTemplate("BSD-3-Clause", "permissive", _BSD_CONDITIONS + _BSD_ENDORSEMENT),
    *_gnu_templates("GPL", "GNU General Public License", "2", "June 1991"),
    *_gnu_templates("GPL", "GNU General Public License", "3", "29 June 2007"),
    *_gnu_templates(
        "LGPL", "GNU Lesser General Public License", "2.1", "February 1999"
    ),
    *_gnu_templates("LGPL", "GNU Lesser General Public License", "3", "29 June 2007"),
    *_gnu_templates(
        "AGPL", "GNU Affero General Public License", "3", "19 November 2007"
    ),
    *_notice_templates("MPL-2.0", "copyleft", "the Mozilla Public License 2.0"),
    LicenseTemplate(
        "MPL-2.0",
        "copyleft",
        "is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("MPL-2.0", "copyleft", "Mozilla Public License Version 2.0"),
    *_creative_commons_templates("BY", "Attribution", "permissive"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike", "copyleft"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives", "restricted"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial", "restricted"),
    *_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"
    ),
    *_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"
    ),
    *_notice_templates("CC0-1.0", "public domain", "CC0", "CC0 1.0"),
    LicenseTemplate("CC0-1.0", "public domain", "CC0 1.0 Universal"),
    LicenseTemplate("CC0-1.0", "public domain", _CC0_WAIVER),
    LicenseTemplate(
        "Unlicense",
        "public domain",
        "free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("All-Rights-Reserved", "restricted", "All rights reserved"),
)
