"""Placement problems as XML files."""

import xml.etree.ElementTree as ET

import pytest

from headroom.plans import placement as pp
from headroom.sources import problems as pr
from headroom.sources.tables import read_table

from datasets import data_dir


def plain(problem):
    """A problem row as sets of tuples; a computer id naming no computer means unplaced."""
    ids = {c.id for c in problem.computer_list}
    return (sorted(map(str, problem.computer_list)),
            sorted(str([*p[:4], p.computer_id if p.computer_id in ids else None]) for p in problem.process_list))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_xml_files_round_trip(spark, tmp_path, scale):
    problems = read_table(spark, data_dir(scale), "placement_problems")
    path = str(tmp_path / "xml")
    pr.write_xml_problems(problems, path)
    wanted = {p.problem_file: plain(p) for p in problems.collect()}
    assert {p.problem_file: plain(p) for p in pr.read_xml_problems(spark, path).collect()} == wanted
    pr.write_xml_problems(problems.limit(1), path)
    assert pr.read_xml_problems(spark, path).count() == 1


def test_solved_files_hold_every_process_on_a_computer(spark, tmp_path):
    problems = read_table(spark, data_dir("sf0.001"), "placement_problems")
    pr.write_xml_problems(problems, str(tmp_path / "in"))
    solved = {r.pool: r for r in pp.solve_xml_files(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()}
    for problem in problems.collect():
        row = solved.pop(problem.problem_file)
        root = ET.fromstring(row.xml)
        computers = {c.get("id"): {e.tag: int(e.text) for e in c} for c in root.find("computerList")}
        used, hard = {k: [0, 0, 0] for k in computers}, 0
        processes = root.findall("processList/CloudProcess")
        assert sorted(int(p.find("id").text) for p in processes) == sorted(p.id for p in problem.process_list)
        assert sorted(c["id"] for c in computers.values()) == sorted(c.id for c in problem.computer_list)
        for p in processes:
            on = used[p.find("computer").get("reference")]
            for i, name in enumerate(("requiredCpuPower", "requiredMemory", "requiredNetworkBandwidth")):
                on[i] += int(p.find(name).text) if p.find(name) is not None else 0
        for k, c in computers.items():
            hard += sum(min(0, c.get(n, 0) - u) for n, u in zip(("cpuPower", "memory", "networkBandwidth"), used[k]))
        assert row.hard == hard
        assert row.soft == -sum(c.get("cost", 0) for k, c in computers.items()
                                if any(p.find("computer").get("reference") == k for p in processes))
    assert not solved


def test_files_from_elsewhere_are_named_by_their_path(spark, tmp_path):
    # A made-up file with elements in another order and an unplaced process.
    (tmp_path / "p.xml").write_text(
        '<CloudBalance id="9"><processList id="1"><CloudProcess id="2"><id>5</id><computer reference="4"/></CloudProcess>'
        '<CloudProcess id="3"><id>6</id></CloudProcess></processList><computerList id="8"><CloudComputer id="4"><id>70</id>'
        "</CloudComputer></computerList></CloudBalance>")
    row = pr.read_xml_problems(spark, str(tmp_path / "p.xml")).first()
    assert row.problem_file.endswith("/p.xml") and [p.computer_id for p in row.process_list] == [70, None]
