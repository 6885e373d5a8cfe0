"""Reading and writing: project tables, the landing zone, stored layers, the provider."""
