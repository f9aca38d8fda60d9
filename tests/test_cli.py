import pytest
from assaylake.cli import main
from assaylake.jobs import all_jobs
from assaylake.sources.tables import table_path
from tests.helpers import assert_same_rows


def test_orchestrator_can_run_steps_individually(warehouse, small_lab, capsys):
    warehouse_arg = f"--warehouse={warehouse.root.path}"

    def run_step(name, *options, run_id=2):
        main(["step", name, f"--run-id={run_id}", warehouse_arg, *options])

    for options in ([], ["--git-commit=c0ffee"], ["--resume"]):
        main(["open", warehouse_arg, *options])
    assert capsys.readouterr().out.split() == ["1", "2", "2"]
    with pytest.raises(ValueError, match="not the one that was opened last"):
        run_step("clean", run_id=1)
    with pytest.raises(ValueError, match="No path"):
        run_step("load_binding")

    run_step("load_binding", f"--binding={table_path(small_lab, 'binding_files')}")
    run_step("load_proteins", f"--proteins={table_path(small_lab, 'protein_files')}")
    with pytest.raises(RuntimeError, match="has not finished load_measurements$"):
        run_step("reshape")
    run_step(
        "load_measurements", f"--in-vivo={table_path(small_lab, 'in_vivo_delivery')}"
    )
    for name in ("check", "clean", "clean", "format"):
        run_step(name)
    with pytest.raises(RuntimeError, match="has not finished reshape$"):
        run_step("finalize")
    for name in ("reshape", "finalize", "finalize"):
        run_step(name)

    manifest = warehouse.read("run_manifest").collect()
    assert len(manifest) == 10 and {
        (entry.run_id, entry.git_commit_hash) for entry in manifest
    } == {(2, "c0ffee")}
    assert all(
        warehouse.table(entry.table_name).paths == [entry.path] for entry in manifest
    )
    assert not warehouse.table("cleaned_protein_binding").superseded_folders()


def test_stages_and_cleans_file_with_custom_schema(warehouse, tmp_path):
    (tmp_path / "rates.csv").write_text("protein_id,kd (nM)\nP1,0.5\nP2,12\n")
    main(
        [
            "stage",
            "rates",
            "csv",
            str(tmp_path / "rates.csv"),
            "--run-id=3",
            f"--warehouse={warehouse.root.path}",
        ]
    )
    main(["clean", "rates", "kd (nM)", f"--warehouse={warehouse.root.path}"])
    assert_same_rows(warehouse.read("cleaned_rates"), [(1, "P2", 12.0, 3)])


def test_lists_superseded_folders_for_retention(spark, warehouse, capsys):
    old_version, _ = (
        warehouse.replace("numbers", spark.range(size)) for size in (1, 2)
    )
    warehouse.replace("others", spark.range(1))
    main(["superseded", f"--warehouse={warehouse.root.path}"])
    assert capsys.readouterr().out.splitlines() == [old_version.path]


def test_lists_all_jobs_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_jobs())
    assert all(line.endswith(".") for line in lines)
