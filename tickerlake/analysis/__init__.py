"""Market analysis over daily bars: peers, risk, backtests, exchange indices and calendar roll-ups."""

from .backtest import crossover_trades
from .market import exchange_index
from .risk import risk_report
from .rollup import period_bars

__all__ = ["crossover_trades", "exchange_index", "period_bars", "risk_report"]
