"""Jobs that write warehouse tables and cursors."""
