"""Reference texts and templates used to train the licence classifier and validate its predictions."""

# Names and aliases for each licence family.
NAMES = {
    "agpl": (
        "GNU Affero General Public License",
        "Affero GPL",
        "GNU AGPL",
        "AGPL-3.0",
        "AGPLv3",
    ),
    "apache": (
        "Apache License, Version 2.0",
        "Apache License",
        "Apache Software License",
        "Apache-2.0",
    ),
    "bsd": (
        "BSD License",
        "BSD-3-Clause",
        "BSD-2-Clause",
        "BSD-style license",
        "Simplified BSD License",
    ),
    "cc-by": (
        "Creative Commons Attribution 4.0 International License",
        "Creative Commons Attribution",
        "CC BY 4.0",
    ),
    "cc-by-nc": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 3.0",
        "CC BY-NC-ND",
    ),
    "cc-by-nd": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
        "CC BY-ND",
    ),
    "cc-by-sa": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
        "CC BY-SA",
    ),
    "gpl": (
        "GNU General Public License, version 3",
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "lgpl": (
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPL-2.1",
    ),
    "mit": ("MIT License", "MIT-style license", "Expat License"),
    "mpl": ("Mozilla Public License, v. 2.0", "Mozilla Public License", "MPL-2.0"),
    "public-domain": ("CC0 1.0 Universal", "CC0", "Creative Commons Zero", "Unlicense"),
}

# Sentence subjects (the licensed work) and the grant clause templates they are combined with.
SUBJECT_PHRASES = (
    "This work",
    "This project",
    "The library",
    "All content",
    "The source code",
    "This file",
    "The photo",
    "It",
)
PLACINGS = (
    "licensed under the {}",
    "licensed under {}",
    "licensed under a {}",
    "released under the {}",
    "distributed under the terms of the {}",
    "available under {} unless otherwise noted",
    "published under a {}",
    "provided to you under the {}",
    "shared under {}",
    "covered by the {}",
    "governed by the {} that can be found in the LICENSE file",
    "subject to the {}",
    "shipped with a {}",
    "dedicated through {}",
)

# Standalone sentence templates that grant a named licence.
GRANTS = (
    "{}",
    "The {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "You may use, copy and modify it under the {}.",
    "Our articles can be reused under {}.",
    "We release all of our tools under the {}.",
    "The package comes with the {}.",
    "The terms of the {} apply to these files.",
    "The author has waived all rights through {}.",
    "Dual-licensed under the {} or a commercial license, at your option.",
    "Licensed under either of the Artistic License or the {}.",
    "Released under the {}; you may not remove this notice.",
    "Distributed under the {}, with no warranty.",
)

# Phrases that negate a following grant clause from `PLACINGS`.
NEGATION_PHRASES = (
    "is not",
    "isn't",
    "is no longer",
    "was never",
    "cannot be",
    "will not be",
)

# Sentence templates that mention a licence without granting it.
MENTIONS = (
    "The {} does not apply to this file.",
    "Do not use the {} here.",
    "Nothing in it falls under the {}.",
    "The {} is a popular choice among developers.",
    "The {} was written many years ago.",
    "The {} allows more than people think.",
    "In her talk she compared the {} with other licences.",
    "This chapter explains the history of the {}.",
    "The course covers the {} and its critics.",
    "Students read the {} and discussed what it means.",
    "The speaker mentioned the {} as an example.",
    "A court ruled that the company had violated the {}.",
    "They wrote an article about the {} last week.",
    "What is the difference between the {} and a patent?",
    "Should I choose the {} for my project?",
    "Unlike the {}, our contract forbids resale.",
    "We considered the {} but decided against it.",
    "Many people have heard of the {}.",
)

# The standard notices of each family, or their opening words.
NOTICES = {
    "agpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ),
    "apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:",
    ),
    "gpl": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ),
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "SPDX-License-Identifier: MIT",
        "Licensed under MIT.",
        "License: MIT",
        "MIT licensed.",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced in any form without the prior written permission",
        "Proprietary and confidential.",
        "Unauthorized copying is strictly prohibited.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "Dedicated to the public domain.",
        "This work is in the public domain.",
    ),
}

# Hard negatives: sentences that use licence vocabulary without naming any of the families.
LOOK_ALIKES = (
    "Copyright 2021 The Authors.",
    "Copyright (c) 2019 Example Ltd.",
    "See the LICENSE file for details.",
    "The pilot lost her license after the accident and asked for permission to appeal.",
    "A licensed electrician must inspect the work under the new rules.",
    "The general public can apply for a fishing licence online.",
    "Researchers at MIT released a study on copyright and creative work.",
    "The Apache web server needs permission to read the file.",
    "All seats are reserved, and the rights to the film were sold in version 2.0 of the deal.",
    "The House of Commons debated licensing hours and the attribution of blame.",
    "The company keeps its proprietary software on a public cloud domain.",
)

# Licences outside the known families, so the classifier learns that a grant alone does not imply a family.
OTHER_NAMES = (
    "Eclipse Public License 2.0",
    "Open Font License",
    "Artistic License",
    "same terms",
    "site licence",
)
