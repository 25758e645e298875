"""Writers for warehouse tables, exported files and outbound deliveries."""
