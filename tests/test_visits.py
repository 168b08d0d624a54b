"""The report over a visit log in text files; the visits are made up for the test."""

from loomstat.plans.visits import visit_report

VISIT = "2026-07-02_{user}_{session}_5_2026-07-02 10:00:{second:02d}_null_{click}_-1_{orders}_null_null_null_3"


def test_report_from_text_files(spark, tmp_path):
    def visit(second, session="s1", click="-1", orders="null"):
        return VISIT.format(user=4, session=session, second=second, click=click, orders=orders)

    one = [visit(1, click="12"), visit(2, click="12"), visit(3, "s0", "12"), visit(4, "s0", "12"), "no visit"]
    two = [visit(1, click="12") + "\r", visit(5, "s2", "12"), visit(6, "s2", orders="7,7"), visit(7, click="3")]
    (tmp_path / "a.txt").write_bytes("\n".join(one).encode())
    (tmp_path / "b.txt").write_bytes("\n".join(two).encode())
    rows = [tuple(r) for r in visit_report(spark, str(tmp_path)).orderBy("category_rank", "session_rank").collect()]
    assert rows == [(1, "12", 5, 0, 0, 1, "s0", 2), (1, "12", 5, 0, 0, 2, "s1", 2), (1, "12", 5, 0, 0, 3, "s2", 1),
                    (2, "3", 1, 0, 0, 1, "s1", 1), (3, "7", 0, 2, 0, None, None, None)]
