"""Phrases and notice templates used for license detection."""

# License names that must match as consecutive words, anywhere in a text.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Sentences from the standard notices of common licenses; matching most of a sentence is enough.
TEMPLATES = {
    "the GNU Affero General Public License": "agpl",
    "All rights reserved": "all-rights-reserved",
    "Licensed under the Apache License, Version 2.0": "apache",
    "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
    "agreements": "apache",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "licensed under a Creative Commons Attribution": "cc-by",
    "Licensed under CC BY": "cc-by",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
    "under CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "under CC BY-SA": "cc-by-sa",
    "has waived all copyright and related or neighboring rights to this work": "cc0",
    "the GNU General Public License": "gpl",
    "under the GNU GPL": "gpl",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
    "without fee is hereby granted": "isc",
    "the GNU Lesser General Public License": "lgpl",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This is free and unencumbered software released into the public domain": "unlicense",
}
