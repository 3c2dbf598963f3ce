"""Typical licence notices by family, and sentences on licences that name none."""

# The usual one-line notices, and the opening sentences of the licence texts themselves.
NOTICES = {
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the Apache License 2.0.",
        "This project is licensed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Licensed under the 3-Clause BSD License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU General Public License, version 2.",
        "Licensed under the GPL v3.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    ],
    "lgpl": [
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "Released under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the LGPL v3.",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "agpl": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "Released under the GNU Affero General Public License.",
        "Licensed under the AGPL v3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License, version 2.0.",
        "Licensed under the MPL 2.0 license.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Released under the Creative Commons Attribution License.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Released under the Creative Commons Attribution-NonCommercial License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "public-domain": [
        "Released under CC0 1.0.",
        "This work is dedicated to the public domain.",
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "SPDX-License-Identifier: CC0-1.0",
        "This is free and unencumbered software released into the public domain under the Unlicense license.",
    ],
}

NO_NOTICE = [
    "Copyright the authors. All rights reserved.",
    "The copyright of this text belongs to its publisher and no part of it may be used without written permission.",
    "He lost his driving licence after the accident.",
    "A fishing license is required on this lake and costs ten dollars for a year.",
    "Please read the license agreement before you install the product.",
    "The restaurant applied for a license to sell alcohol and the city said no.",
    "Which license should I choose for my project?",
    "The general said that the public must accept the version of the government under the terms of the license.",
    "The license plate of the car was found in the river.",
    "This software is licensed, not sold, under a proprietary commercial license.",
    "The company was released from the license fee in the first year.",
    "The film was licensed under a contract with the studio.",
    "You need a valid license key to use this software.",
    "The court said copyright law does not protect ideas.",
]
