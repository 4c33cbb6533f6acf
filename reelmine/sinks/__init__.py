"""Writers for versioned outputs, stored tables and text reports."""
