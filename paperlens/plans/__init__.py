"""The jobs: one function per dataset or report.

Every job takes a ``SparkSession`` and the folder holding the corpus tables
(``catalogue``, ``papers``, ``paper_files``, ``lexicon`` as Parquet), plus
its own parameters, and returns a DataFrame.  Jobs that publish a dataset
write it (to ``out`` or a fresh folder under the session's shared checkpoint
root) and return it as read back.

Modules:

* ``mentions``  -- vocabulary mention tables, rankings and vocabulary reports
* ``catalogue`` -- bronze catalogue, current and historical views, profiles
* ``papers``    -- paragraphs, authors, affiliations, sketches
* ``links``     -- catalogue records joined with their parsed papers
* ``identities`` -- the persons behind author listings
* ``graphs``    -- co-authorship components and citation PageRank
* ``words``     -- n-grams, inverted index, near duplicates, topics, entities
* ``intake``    -- landed files: bronze documents, quarantine, corpus upserts
* ``backfill``  -- rankings as past runs would have produced them
* ``pipeline``  -- the daily bronze, silver and gold refresh

Each module keeps, beside its jobs, DuckDB SQL stating what the jobs return;
the tests run it over the same tables and compare.
"""
