"""Wordings of licences: whole texts, and the notices that name a licence in a file or a readme."""

from __future__ import annotations

import re
from itertools import product
from pathlib import Path

#: Titles with the versions of each licence, as short notices name them.
TITLES = {
    "GPL": ("GNU General Public License", ("1.0", "2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GFDL": ("GNU Free Documentation License", ("1.1", "1.2", "1.3")),
    "MPL": ("Mozilla Public License", ("1.0", "1.1", "2.0")),
    "EPL": ("Eclipse Public License", ("1.0", "2.0")),
    "CDDL": ("Common Development and Distribution License", ("1.0", "1.1")),
    "Apache": ("Apache License", ("1.1", "2.0")),
    "Artistic": ("Artistic License", ("1.0", "2.0")),
    "OFL": ("SIL Open Font License", ("1.0", "1.1")),
    "BSL": ("Boost Software License", ("1.0",)),
}
GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Wordings that leave the licence or its version open.
OPEN = ""


def notices() -> dict[str, list[str]]:
    """Usual notices by licence; those under ``OPEN`` name none."""
    found = {
        "MIT": ["Released under the MIT License", "Licensed under the MIT License",
                "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction",
                "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
                "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
                "persons to whom the Software is furnished to do so, subject to the following conditions:"],
        "BSD-3-Clause": ["Released under the BSD License", "Licensed under the BSD 3-Clause License",
                         "Redistribution and use in source and binary forms, with or without modification, are permitted"],
        "BSD-2-Clause": ["Licensed under the BSD 2-Clause License"],
        "ISC": ["Licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
                "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
        "CC0-1.0": ["Licensed under CC0 1.0", "This work is dedicated to the public domain under Creative Commons CC0 1.0 Universal"],
        OPEN: ["Licensed under the GNU General Public License", "Licensed under the GNU Lesser General Public License",
               "Licensed under a Creative Commons License"],
    }
    for name, (title, versions) in TITLES.items():
        for version in versions:
            short = version.removesuffix(".0") if name in GNU else version
            found.setdefault(f"{name}-{version}", []).extend([
                f"Licensed under the {title}, Version {short}", f"This work is licensed under the {title}, version {short}"])
    found["Apache-2.0"].append("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                               "compliance with the License.")
    found["MPL-2.0"].append("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.")
    found["MPL-1.1"].append("The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
                            "use this file except in compliance with the License.")
    for (name, kind), thing in product(GNU.items(), ("program", "library")):
        opening = f"This {thing} is free software: you can redistribute it and/or modify"
        grant = f"it under the terms of the GNU {kind} Public License"
        found[OPEN] += [opening, grant, f"{grant} as published by", f"{opening} {grant}"]
        for version in TITLES[name][1]:
            short = version.removesuffix(".0")
            for choice in (f"either version {short} of the License, or (at your option) any later version.", f"version {short} of the License."):
                found[f"{name}-{version}"].append(f"{opening} {grant} as published by the Free Software Foundation, {choice}")
    for code, title in CREATIVE_COMMONS.items():
        for version, reach in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            found[f"CC-{code}-{version}"] = [
                f"Licensed under CC {code} {version}", f"This work is licensed under a Creative Commons {title} {version} {reach} License"]
    return found


def own_title(name: str) -> str:
    """Words that the whole text of a licence holds one after another and those of its near relatives don't; may be empty."""
    family, _, version = name.rpartition("-")
    if name == "LGPL-2.0":
        return "gnu library general public license version 2"
    if family.startswith("CC-"):
        title = f"{CREATIVE_COMMONS[family[3:]]} {version} international"
    elif family in TITLES and family != "Artistic":
        title = f"{TITLES[family][0]} version {version.removesuffix('.0') if family in GNU else version}"
    else:
        return ""
    return plain(title)


def plain(text: str) -> str:
    """Lower-case words with one space between them."""
    return " ".join(re.findall("[a-z0-9]+", text.lower()))


def texts() -> dict[str, list[str]]:
    """Whole texts by licence."""
    return {path.stem: [path.read_text(encoding="utf-8")] for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
