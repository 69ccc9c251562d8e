"""Column role inference from a DataFrame's schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

# The label column, and the name substring that marks a numeric column as an identifier.
LABEL = "target"
ID_MARKER = "sk_id"


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of columns with any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names containing ``substring`` (case-insensitive), in schema order."""
    return [name for name in df.columns if substring.lower() in name.lower()]


@dataclass(frozen=True)
class Roles:
    """Mapping from column name to role, in schema order.

    Roles are 'label', 'identifier', 'categorical', 'numeric' (including booleans) and 'other'.
    'other' covers dates and nested types, which need numeric encoding before use as features.
    """

    by_column: dict[str, str]

    @classmethod
    def of(
        cls, df: DataFrame, label_col: str = LABEL, id_marker: str = ID_MARKER
    ) -> "Roles":
        """Infer each column's role from its data type and name."""

        def infer_role(name: str, data_type: DataType) -> str:
            if name == label_col.lower():
                return "label"
            if isinstance(data_type, StringType):
                return "categorical"
            if not isinstance(data_type, (NumericType, BooleanType)):
                return "other"
            return "identifier" if id_marker.lower() in name else "numeric"

        return cls(
            {
                field.name: infer_role(field.name.lower(), field.dataType)
                for field in df.schema
            }
        )

    def having(self, *roles: str) -> list[str]:
        """Return the names of columns with any of the given roles."""
        return [name for name, role in self.by_column.items() if role in roles]

    @property
    def numeric(self) -> list[str]:
        """Names of the numeric feature columns."""
        return self.having("numeric")

    @property
    def categorical(self) -> list[str]:
        """Names of the categorical (string) feature columns."""
        return self.having("categorical")
