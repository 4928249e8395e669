"""End-to-end jobs: analyses, snapshot loads and the jobs run over a landed-table folder."""
