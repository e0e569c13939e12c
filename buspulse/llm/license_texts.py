"""Official notice templates for each licence family, and hard negatives that grant no licence."""

# Templates shared across families. The placeholder takes the family's full name.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under the terms of {}.",
    "This work is licensed under {}.",
    "Text is available under {}.",
)
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published"
    " by the Free Software Foundation"
)

# Maps each family to its names, SPDX identifiers and family-specific notices.
_FAMILIES = {
    "MIT": (
        ["the MIT License"],
        ["MIT"],
        [
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
            ' associated documentation files (the "Software"), to deal in the Software without restriction',
            "The above copyright notice and this permission notice shall be included in all copies or substantial"
            " portions of the Software.",
        ],
    ),
    "Apache": (
        [
            "the Apache License, Version 2.0",
            "the Apache License 2.0",
            "the Apache 2.0 License",
        ],
        ["Apache-2.0"],
        [
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
            " compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        ],
    ),
    "BSD": (
        ["the BSD License", "the BSD 3-Clause License", "the BSD 2-Clause License"],
        ["BSD-2-Clause", "BSD-3-Clause"],
        [
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
            " that the following conditions are met",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        ],
    ),
    "ISC": (
        ["the ISC License"],
        ["ISC"],
        [
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
            " hereby granted"
        ],
    ),
    "GPL": (
        [
            "the GNU General Public License",
            "the GNU General Public License, version 3",
            "the GNU GPL",
        ],
        ["GPL-2.0", "GPL-3.0"],
        [_GNU_HEADER.format("GNU General Public License")],
    ),
    "LGPL": (
        [
            "the GNU Lesser General Public License",
            "the GNU Lesser General Public License, version 3",
            "the GNU LGPL",
        ],
        ["LGPL-2.1", "LGPL-3.0"],
        [_GNU_HEADER.format("GNU Lesser General Public License")],
    ),
    "AGPL": (
        [
            "the GNU Affero General Public License",
            "the GNU Affero General Public License, version 3",
            "the GNU AGPL",
        ],
        ["AGPL-3.0"],
        [_GNU_HEADER.format("GNU Affero General Public License")],
    ),
    "MPL": (
        ["the Mozilla Public License", "the Mozilla Public License, version 2.0"],
        ["MPL-2.0"],
        [
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
        ],
    ),
    "EPL": (
        ["the Eclipse Public License"],
        ["EPL-1.0", "EPL-2.0"],
        [
            "This program and the accompanying materials are made available under the terms of the Eclipse Public"
            " License"
        ],
    ),
    "CC-BY": (
        [
            "CC BY 4.0",
            "CC BY 3.0",
            "a Creative Commons Attribution 4.0 International License",
        ],
        ["CC-BY-4.0"],
        [],
    ),
    "CC-BY-SA": (
        [
            "CC BY-SA 4.0",
            "CC BY-SA 3.0",
            "a Creative Commons Attribution-ShareAlike 4.0 International License",
        ],
        ["CC-BY-SA-4.0"],
        ["Text is available under the Creative Commons Attribution-ShareAlike License"],
    ),
    "CC-BY-NC": (
        ["CC BY-NC 4.0", "CC BY-NC 3.0", "CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0"]
        + ["a Creative Commons Attribution-NonCommercial 4.0 International License"],
        ["CC-BY-NC-4.0"],
        [],
    ),
    "CC-BY-ND": (
        [
            "CC BY-ND 4.0",
            "CC BY-ND 3.0",
            "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        ],
        ["CC-BY-ND-4.0"],
        [],
    ),
    "public-domain": (
        ["CC0 1.0", "the Unlicense"],
        ["CC0-1.0", "Unlicense"],
        [
            "This is free and unencumbered software released into the public domain.",
            "has waived all copyright and related or neighboring rights to this work.",
            "This work is dedicated to the public domain.",
        ],
    ),
    "proprietary": (
        [],
        [],
        [
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ],
    ),
}

TEMPLATES = {
    family: [grant.format(name) for name in names for grant in _GRANT_TEMPLATES]
    + [f"SPDX-License-Identifier: {identifier}" for identifier in identifiers]
    + notices
    for family, (names, identifiers, notices) in _FAMILIES.items()
}

# Hard negatives for the unknown class: sentences that use licence vocabulary but are not notices.
HARD_NEGATIVES = (
    "You may not drive without a license, and a copy of it is not enough.",
    "The restaurant is licensed under the terms of the local act.",
    "The prisoner was released under the conditions of the agreement.",
    "The report was distributed to the general public free of charge.",
    "They studied software at MIT and work for a public foundation.",
    "The Apache helicopter is available in version 2.0.",
    "All seats are reserved, and all rights of way stay open.",
    "Permission was granted to use the hall for any purpose.",
    "The creative class met on the commons under the eclipse.",
    "Send a copy by mail, with the publisher in cc, by 4 o'clock.",
    "The gnu and the lesser kudu are subject to international protection.",
    "This work is published in part, and the source of the text is given above.",
    "The domain name is free, but the file may be modified without notice.",
    "This program is licensed under a license that is provided with it.",
)
