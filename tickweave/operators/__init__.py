"""DataFrame -> DataFrame operators over bars, sessions and daily history."""
