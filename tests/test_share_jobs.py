"""Check that the file share's filing and consolidation jobs overwrite only the affected data."""

from datetime import datetime

from billmill.jobs.share import Consolidations, FiledReports, write_inventory
from billmill.sources.listings import list_share
from billmill.sources.tables import Table
from tests.support import get_file_mtimes, make_share_file, table, values

ALFA, BETA, GAMA = (f"reports/{client}/01-2024" for client in ("ALFA", "BETA", "GAMA"))


def create_share_dfs(spark, files, ids_with_lines):
    lines = [{"share_id": share_id, "row_no": 2} for share_id in ids_with_lines]
    return table(spark, "share_files", files), table(spark, "report_lines", lines)


def test_filing_overwrites_only_reports_with_the_same_name(spark, tmp_path):
    files = [
        make_share_file(1, ALFA, "7_ALFA.xlsx", day=9),
        make_share_file(2, ALFA, "8_ALFA.xlsx"),
        make_share_file(3, ALFA, "9_ALFA.xlsx"),
        make_share_file(4, "staging", "7_ALFA.xlsx"),
    ]
    staged_reports = FiledReports(spark, tmp_path / "staged")
    staged_reports.file_staged(*create_share_dfs(spark, files, [1, 2, 3, 4]))
    assert values(staged_reports.table.read(), "share_id") == [4]

    all_reports = FiledReports(spark, tmp_path / "all")
    all_reports.take_over(*create_share_dfs(spark, files, [1, 2, 3, 4]))
    for _ in range(2):
        all_reports.file_staged(*create_share_dfs(spark, files, [1, 2, 3, 4]))
        assert values(all_reports.table.read(), "share_id", "folder") == [
            (2, ALFA),
            (3, ALFA),
            (4, ALFA),
        ]

    new_files = [
        make_share_file(5, "staging", "8_ALFA.xlsx"),
        make_share_file(6, "staging", "9_ALFA.xlsx"),
    ]
    all_reports.file_staged(*create_share_dfs(spark, new_files, [5]))
    assert values(all_reports.table.read(), "share_id") == [4, 5]


def test_refresh_rewrites_only_stale_folders(spark, tmp_path):
    consolidations = Consolidations(spark, tmp_path)
    initial_files = [
        make_share_file(1, ALFA, "1_ALFA.xlsx"),
        make_share_file(2, BETA, "2_BETA.xlsx"),
        make_share_file(3, GAMA, "3_GAMA.xlsx"),
    ]
    consolidations.write_details(
        *create_share_dfs(
            spark, [*initial_files, make_share_file(9, ALFA, "9_ALFA.xlsx")], [1, 2, 3]
        )
    )
    assert values(consolidations.skipped.read(), "share_id") == [9]
    mtimes_before = get_file_mtimes(tmp_path)

    consolidated_files = [
        make_share_file(10 + n, folder, "CONSOLIDADO.xlsx")
        for n, folder in enumerate((ALFA, BETA, GAMA))
    ]
    changed_files = [
        make_share_file(4, BETA, "4_BETA.xlsx", day=2),
        make_share_file(5, GAMA, "3_GAMA.xlsx", day=2),
    ]
    for _ in range(2):
        states = consolidations.refresh_details(
            *create_share_dfs(
                spark,
                [*initial_files[:2], *consolidated_files, *changed_files],
                [1, 2, 4],
            )
        )
        assert values(states) == [
            (ALFA, 1, "current", 0),
            (BETA, 2, "stale", 2),
            (GAMA, 1, "stale", 0),
        ]
        assert values(consolidations.detail.read(), "folder", "share_id") == [
            (ALFA, 1),
            (BETA, 2),
            (BETA, 4),
        ]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()


def test_inventory_lists_staged_files_on_disk(spark, tmp_path):
    root = tmp_path / "the share"
    for name in (
        "staging/7_A B%.xlsx",
        "staging/revisão/8_B.xlsx",
        "staging/~$7_A.xlsx",
        "reports/9_C.xlsx",
        "x.xlsx",
    ):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text("abc")
    (root / "staging/_A: B").mkdir()
    (root / "staging/_A: B/_empty.xlsx").touch()
    write_inventory(
        list_share(spark, str(root)), tmp_path, datetime(2024, 3, 1, 14, 5, 9)
    )
    inventory = values(
        Table(spark, tmp_path / "inventory_20240301_140509").read(),
        "full_path_file",
        "file_size",
    )
    assert inventory == [
        ("staging/7_A B%.xlsx", 3),
        ("staging/_A: B/_empty.xlsx", 0),
        ("staging/revisão/8_B.xlsx", 3),
    ]
