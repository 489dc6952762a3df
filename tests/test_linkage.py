"""Tests for record linkage when most permits have no candidate match."""

from platewatch.operators import linkage
from platewatch.plans import identity
from tests.support import make_inspection_row, collect_by_key, write_tables


def test_names_are_indexed_only_at_shared_addresses(spark, tmp_path, monkeypatch):
    permits = [(f"Diner {number}", str(number)) for number in range(200)]
    permits += [("Bellissimos", "9a"), ("Bellissimo", "9A")]
    rows = [
        make_inspection_row(
            camis,
            "10-03-2024",
            dba=name,
            building=building,
            street="Main St",
            zipcode="21307",
        )
        for camis, (name, building) in enumerate(permits)
    ]
    original_rare_pieces = linkage.rare_pieces
    indexed_row_counts = []

    def spy_rare_pieces(df, *args):
        indexed_row_counts.append(df.count())
        return original_rare_pieces(df, *args)

    monkeypatch.setattr(linkage, "rare_pieces", spy_rare_pieces)
    result = collect_by_key(
        identity.resolve_same_business(spark, write_tables(tmp_path, inspections=rows))
    )
    business_id_by_camis = {camis: row["business_id"] for camis, row in result.items()}
    assert business_id_by_camis == {camis: camis for camis in range(201)} | {201: 200}
    assert indexed_row_counts == [2]
