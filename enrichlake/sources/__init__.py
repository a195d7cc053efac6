"""Reading and writing the warehouse tables and the landed feed pages."""
