"""Transfer planning: split points, data statistics and write time estimates."""
