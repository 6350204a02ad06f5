"""Window and top-N settings for hot item rankings."""

from tillstream.functions.time import HOUR, MINUTE
from tillstream.operators.sliding import SlidingWindow

# Rank the top three by view count in a one-hour window sliding every five minutes.
HOT_WINDOW = SlidingWindow(size=HOUR, slide=5 * MINUTE)
RANKING_SIZE = 3
