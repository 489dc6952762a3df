import textwrap
from importlib import resources
from pathlib import Path

import pytest

from platewatch.llm.license_catalog import ALL_RIGHTS_RESERVED, read_licenses
from platewatch.llm.licenses import canonical_digests, scan_licenses
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, to_sorted_tuples
from tests.support import physical_plan

LICENSE_TEXTS_FOLDER = resources.files("platewatch.llm") / "license_texts"
MIT, BSD = (
    (LICENSE_TEXTS_FOLDER / f"{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause")
)
NO_LICENSE_RESULT = (None, [], False, None)
SYSTEM_LICENSES_FOLDER = Path("/usr/share/common-licenses")


def test_detects_full_texts_and_notices_across_formatting_and_spelling_variants(spark):
    # The copyright holders are fictional.
    commented_bsd = textwrap.indent(textwrap.fill(BSD, 31), " * ").replace("\n", "\r\n")
    mit_variant = (
        MIT.upper().replace("SUBLICENSE", "sub-licence").replace("HOLDERS", "owners")
    )
    cases = {
        f"The MIT License (MIT)\n\nCopyright (c) 2031 Ada Example\n\n{MIT}": (
            "MIT",
            True,
        ),
        f"© Example Ltd.\nAll rights reserved.\n{commented_bsd}": (
            "BSD-3-Clause",
            True,
        ),
        f"Copyright 2031 Ada Example\n{MIT}".replace("\n", "\r"): ("MIT", True),
        mit_variant.replace(" AND ", " & "): ("MIT", True),
        "Some prose.\n// spdx-license-identifier: apache-2.0\nMore prose.": (
            "Apache-2.0",
            False,
        ),
        "Prose.\nReleased under the MIT licence!": ("MIT", False),
    }
    expected_by_text = {
        text: (name, [name], is_full_text, True)
        for text, (name, is_full_text) in cases.items()
    }
    expected_by_text[
        "Licensed under ISC.\nLicensed under CC BY-NC 4.0.\nAll rights reserved."
    ] = (
        "CC-BY-NC-4.0",
        ["CC-BY-NC-4.0", "ISC", ALL_RIGHTS_RESERVED],
        False,
        False,
    )
    expected_by_text[MIT.replace("free of charge", "for a fee")] = NO_LICENSE_RESULT
    expected_by_text["This is not released under the MIT License."] = NO_LICENSE_RESULT

    rows = [*enumerate(expected_by_text), *EDGE_CASE_ROWS]
    result_df = scan_licenses(make_documents_df(spark, rows))
    expected = [
        (doc_id, *expected_by_text.get(text, NO_LICENSE_RESULT))
        for doc_id, text in set(rows)
    ]
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(expected)
    assert "Arrow" not in physical_plan(result_df)


@pytest.mark.skipif(
    not SYSTEM_LICENSES_FOLDER.is_dir(), reason="this system has no license texts"
)
def test_detects_long_licenses_by_digest(spark):
    apache, gpl, mpl = (
        (SYSTEM_LICENSES_FOLDER / name).read_text()
        for name in ("Apache-2.0", "GPL-3", "MPL-2.0")
    )
    # The copyright holder is fictional.
    cases = {
        apache.replace(
            "[yyyy] [name of copyright owner]", "2031 Ada Example"
        ): "Apache-2.0",
        apache.partition("APPENDIX")[0].replace("http:", "https:"): "Apache-2.0",
        textwrap.indent(gpl.upper().replace("LICENSE", "LICENCE"), "# "): "GPL-3.0",
        mpl.replace("*", ""): "MPL-2.0",
        gpl.replace("royalty-free", "royalty-bearing"): None,
    }
    actual = (
        scan_licenses(make_documents_df(spark, enumerate(cases)))
        .sort("doc_id")
        .collect()
    )
    assert [row.license for row in actual] == list(cases.values())
    assert [row.permissive for row in actual] == [True, True, False, False, None]


@pytest.mark.usefixtures("as_if_huge")
def test_scans_with_custom_catalog_loaded_from_files(spark, tmp_path):
    (tmp_path / "House-1.0.txt").write_text("Share it within the organisation.")
    docs_df = make_documents_df(
        spark, [(1, "SHARE it\nwithin the organization"), (2, MIT)]
    )
    result_df = scan_licenses(
        docs_df, canonical_digests(read_licenses(spark, str(tmp_path)))
    )
    expected = [(1, "House-1.0", ["House-1.0"], True, False), (2, *NO_LICENSE_RESULT)]
    assert to_sorted_tuples(result_df.collect()) == expected


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
