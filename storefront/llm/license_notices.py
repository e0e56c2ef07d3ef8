"""Reference texts for training the license classifier and for template matching."""

# Standard notices and opening clauses of public licenses, keyed by license family.
NOTICES = {
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Use of this source code is governed by a BSD-style license that can be found in the "
        "LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-2.0-or-later",
        "Licensed under the GPLv3.",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
        "International License.",
    ),
    "public-domain": (
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "This is free and unencumbered software released into the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced without prior written permission.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Tokens that identify a license. The same notice without them refers to a different license.
LICENSE_NAME_WORDS = frozenset(
    "mit bsd apache mozilla mpl gnu gpl gplv lesser lgpl affero agpl cc commons sa sharealike "
    "nd noderivatives nc noncommercial".split()
)

# Boilerplate that often precedes a notice, regardless of license family.
COPYRIGHT_LINE = "Copyright (c) the authors. All rights reserved."

# Sentences that share vocabulary with the notices but belong to none of the license families.
HARD_NEGATIVES = (
    "This work is licensed under a custom license.",
    "Released under the terms of the license agreement.",
    "Licensed under the Eclipse Public License, Version 2.0.",
    "See the LICENSE file for the terms of use.",
    "SPDX-License-Identifier: LicenseRef-Other",
    "You may not drive without a license.",
    "The bar is licensed under state law.",
    "The prisoner was released under the terms of the treaty.",
    "She studied computer science at MIT.",
    "The Apache web server was updated to version 2.4.",
    "Mozilla released a new version of the browser.",
    "BSD and GNU tools can be found on most systems.",
    "The library is open to the general public free of charge.",
    "The Free Software Foundation published a report on this program.",
    "Creative Commons is an international organization.",
    "Please cc me by Friday.",
    "All seats are reserved, and all people have the same rights.",
    "The domain name is public.",
    "Permission was granted for a copy of the documentation.",
    "Smoking is strictly prohibited in any part of this building.",
    "This project keeps its source code and binary files in one place.",
)
