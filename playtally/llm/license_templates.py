"""Name and standard notice templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Reference text that identifies a license.

    A block with the same word count matches if it contains at least the fraction ``containment`` of
    the template's distinct words. If ``verbatim`` is set, the word sequence must match exactly.
    """

    label: str
    text: str
    containment: float = 0.8
    verbatim: bool = False


def build_name_template(label: str, name: str) -> LicenseTemplate:
    """Build a template that matches a license name word for word."""
    return LicenseTemplate(label, name, containment=1.0, verbatim=True)


# These three names cover nearly every mention of the most common licenses.
FAMILY_NAME_TEMPLATES = (
    build_name_template("mit", "MIT License"),
    build_name_template("apache", "Apache License"),
    build_name_template("gpl", "General Public License"),
)

# Additional names, as spelled by the license stewards and the SPDX list.
OTHER_NAME_TEMPLATES = (
    build_name_template("agpl", "Affero General Public License"),
    build_name_template("all-rights-reserved", "All rights reserved"),
    build_name_template("apache", "SPDX-License-Identifier: Apache"),
    build_name_template("bsd", "BSD License"),
    build_name_template("bsd", "SPDX-License-Identifier: BSD"),
    build_name_template("cc-by", "CC BY 4.0"),
    build_name_template("cc-by-nc", "CC BY-NC"),
    build_name_template("cc-by-nc", "Attribution-NonCommercial"),
    build_name_template("cc-by-sa", "CC BY-SA"),
    build_name_template("cc-by-sa", "Attribution-ShareAlike"),
    build_name_template("cc0", "CC0 1.0"),
    build_name_template("gpl", "SPDX-License-Identifier: GPL"),
    build_name_template("lgpl", "Lesser General Public License"),
    build_name_template("mit", "SPDX-License-Identifier: MIT"),
    build_name_template("mpl", "Mozilla Public License"),
)

# The opening text of each license's standard notice.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = (*FAMILY_NAME_TEMPLATES, *OTHER_NAME_TEMPLATES, *NOTICE_TEMPLATES)
