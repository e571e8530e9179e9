"""Generic DataFrame operators: projections, per-key selections, first-wins loading, ids."""
