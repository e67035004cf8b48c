"""Default notice templates for the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The text and matching criteria of a licence notice.

    A passage matches if it contains at least ``coverage`` of the template's IDF weight, with each word within
    ``slack`` words of its expected position, and contains every key phrase verbatim.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...]
    coverage: float = 0.6
    slack: int = 2


def make_phrase_template(label: str, text: str) -> LicenseTemplate:
    """Create a template that requires an exact phrase match."""
    return LicenseTemplate(label, text, (text,), coverage=1.0, slack=0)


# Phrases that identify a licence family regardless of context.
BASE_PHRASES = (
    make_phrase_template("cc-by", "cc by"),
    make_phrase_template("gpl", "general public license"),
    make_phrase_template("reserved", "all rights reserved"),
)

# Standard short notices and opening sentences of widely used licences, with SPDX-style labels.
NOTICE_TEMPLATES = (
    LicenseTemplate("mit", "released under the MIT License", ("MIT License",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        ("free of charge", "obtaining a copy"),
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        ("source and binary forms",),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        ("with or without fee",),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "lgpl",
        "the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenseTemplate(
        "agpl",
        "the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    LicenseTemplate(
        "unlicense",
        "free and unencumbered software released into the public domain",
        ("unencumbered software",),
    ),
    LicenseTemplate("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *(
        LicenseTemplate(
            f"gpl-{version}.0",
            f"{prefix} version {version}",
            ("GNU General Public", f"version {version}"),
        )
        for version in (2, 3)
        for prefix in (
            "under the GNU General Public License,",
            "the GNU General Public License as published by the Free Software Foundation, either",
        )
    ),
    *(
        LicenseTemplate(
            f"cc-{variant}-{version}",
            f"licensed under CC {variant} {version}",
            (f"CC {variant} {version}",),
        )
        for variant in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd")
        for version in ("3.0", "4.0")
    ),
)

TEMPLATES = (*BASE_PHRASES, *NOTICE_TEMPLATES)
