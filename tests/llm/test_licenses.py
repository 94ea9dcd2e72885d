from tessera.llm.licenses import file_licenses, full_texts

FILES = [
    (1, "a/x.py", "code\nReleased under the MIT License.\nmore code"),
    (2, "a/LICENSE", "Licensed under the Apache License, Version 2.0."),
    (3, "a/b/y.py", "plain code"),
    (4, "a/b/c/LICENSE.txt", "This work is licensed under the GNU General Public License, version 3."),
    (5, "a/b/c/d/z.py", None),
    (6, "top.py", ""),
    (7, None, "nothing"),
    (8, "ab/w.py", "my driving license has a photograph of a cat and a dog on it"),
    (3, "a/b/y.py", "plain code"),
]


def test_own_then_nearest_directory(spark):
    files = spark.createDataFrame([(*f, "clash") for f in FILES], "doc_id long, path string, text string, license string")
    found = sorted((r.doc_id, r.license, r.inherited_from) for r in file_licenses(files).collect())
    assert found == [(1, "MIT", None), (2, "Apache-2.0", None), (3, "Apache-2.0", "a"), (3, "Apache-2.0", "a"),
                     (4, "GPL-3.0", None), (5, "GPL-3.0", "a/b/c"), (6, None, None), (7, None, None), (8, None, None)]
    assert file_licenses(files.limit(0)).count() == 0


def test_complete_license_files(spark):
    texts = full_texts()
    rows = [(i, f"{name}/{file}", text) for i, (name, whole) in enumerate(sorted(texts.items())) for file, text in (
        ("LICENSE", f"Copyright (c) 2021 The authors of a made-up project\n\n{whole}"), ("src/a.py", "plain code"))]
    files = spark.createDataFrame([*rows, (99, "b.py", "the license of the work and of the parts to the left")],
                                  "doc_id long, path string, text string")
    found = {r.path: r.license for r in file_licenses(files).collect()}
    assert found == {path: path.split("/")[0] for _, path, _ in rows} | {"b.py": None}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0", "CC-BY-4.0", "CC-BY-NC-4.0"} <= set(texts)
