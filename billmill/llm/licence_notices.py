"""Default phrases and notice templates for the licence scan."""

# Licence names, matched as consecutive words anywhere in the text.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# GNU licence labels mapped to the required words in their names.
_GNU = {
    "gpl": "{GNU General}",
    "lgpl": "{GNU Lesser General}",
    "agpl": "{GNU Affero General}",
}

# Licences whose label is also the prefix of their SPDX identifiers.
_SPDX_FAMILIES = ("mit", "apache", "bsd", "isc", "mpl", "epl", *_GNU)

# Creative Commons licence variants and the full names of their conditions.
_CREATIVE_COMMONS = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")
_CONDITIONS = {
    "by": "Attribution",
    "sa": "ShareAlike",
    "nd": "NoDerivatives",
    "nc": "NonCommercial",
}

# Sentences from standard notices. Words in braces distinguish similar licences and are required for a match.
TEMPLATES = (
    ("mit", "Licensed under the {MIT} License"),
    ("mit", "Released under the {MIT License}"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    ("apache", "Licensed under the {Apache} License, Version 2.0"),
    (
        "apache",
        "Licensed to the {Apache} Software Foundation (ASF) under one or more contributor license agreements",
    ),
    (
        "bsd",
        "{Redistribution} and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("bsd", "Licensed under the {BSD} License"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without {fee} "
        "is hereby granted",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the {Mozilla} Public License",
    ),
    (
        "epl",
        "This program and the accompanying materials are made available under the {Eclipse} Public License",
    ),
    (
        "unlicense",
        "This is free and {unencumbered} software released into the public domain",
    ),
    ("cc0", "{CC0} 1.0 Universal Public Domain Dedication"),
    ("all-rights-reserved", "{All rights reserved}"),
    *(
        (label, f"This work is licensed under the {name} Public License")
        for label, name in _GNU.items()
    ),
    *(
        (
            label,
            f"You can redistribute it and/or modify it under the terms of the {name} Public License",
        )
        for label, name in _GNU.items()
    ),
    *((f"cc-{terms}", f"Licensed under {{CC {terms}}}") for terms in _CREATIVE_COMMONS),
    *(
        (
            f"cc-{terms}",
            f"{{Creative Commons {' '.join(map(_CONDITIONS.get, terms.split('-')))}}} License",
        )
        for terms in _CREATIVE_COMMONS
    ),
    *((name, f"{{SPDX}}-License-Identifier: {{{name}}}") for name in _SPDX_FAMILIES),
)
