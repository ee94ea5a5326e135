"""Query plans over trips and the operational tables, one function per question."""
