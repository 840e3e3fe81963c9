"""The four built-in vocabularies: diseases, coronavirus strains, health
consequences ("effect") and health interventions, 188 entries in all.

Jobs take any vocabulary table with columns ``entry_id, lexicon, category,
subcategory, term``; :func:`builtin_lexicon` builds that table from the text
below, numbering entries from 0 in the order written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# One line per group: lexicon | category | subcategory (may be empty) | terms
# separated by "; ".  Spelling, case and order are significant: a term listed
# under two categories stands for two entries.
BUILTIN_VOCABULARIES = """
disease | Respiratory Diseases |  | COVID-19; SARS; Influenza
disease | Infectious Diseases |  | Ebola
disease | Respiratory Diseases |  | H1N1; MERS
disease | Infectious Diseases |  | Tuberculosis; Malaria; HIV
disease | Respiratory Diseases |  | Pneumonia; Chronic Obstructive Pulmonary Disease; Asthma; Acute Respiratory Distress Syndrome; Respiratory failure
disease | Cardiovascular Diseases |  | Hypertension; Heart failure; Myocardial infarction; Coronary artery disease; Arrhythmia; Cardiomyopathy
disease | Metabolic Diseases |  | Diabetes; Hyperglycemia; Insulin resistance; Obesity; Metabolic syndrome
disease | Kidney Diseases |  | Chronic Kidney Disease; Acute Kidney Injury; Dialysis; End-stage renal disease
disease | Cancers |  | Cancer; Chemotherapy; Immunotherapy; Lung cancer; Hematological malignancies; Solid tumors
disease | Autoimmune Diseases |  | Rheumatoid arthritis; Systemic lupus erythematosus; Multiple sclerosis; Psoriasis; Crohn's disease; Immunosuppression
disease | Neurological Diseases |  | Alzheimer's disease; Parkinson's disease; Stroke
disease | Psychiatric Disorders |  | Depression; Anxiety; Post-traumatic stress disorder
disease | Liver Diseases |  | Liver cirrhosis; Hepatitis; Fatty liver disease; Hepatic failure
disease | Infectious Diseases |  | Pneumocystis pneumonia; Cytomegalovirus; Fungal infections
disease | Other Diseases |  | Pregnancy complications; Thrombosis; Coagulopathy; Sepsis; Multi-organ failure
strain | Alphacoronavirus |  | Alphacoronavirus; HCoV-229E; 229E; HCoV-NL63; NL63
strain | Betacoronavirus |  | Betacoronavirus; SARS-CoV; SARS; MERS-CoV; MERS; SARS-CoV-2; COVID-19; 2019-nCoV
strain | Gammacoronavirus |  | Gammacoronavirus; gamma coronavirus; avian coronavirus; IBV
strain | Deltacoronavirus |  | Deltacoronavirus; Delta-CoV; Porcine Deltacoronavirus; PDCoV
strain | Human Coronaviruses |  | Human Coronaviruses; HCoV-229E; 229E; HCoV-NL63; HCoV-OC43; HCoV-HKU1
strain | Animal Coronaviruses |  | Animal Coronaviruses; bat coronavirus; Bat-CoV; camel coronavirus; avian coronavirus; IBV; Porcine Deltacoronavirus; PDCoV
effect | Respiratory Problems |  | ARDS; acute respiratory distress syndrome; dyspnea; hypoxia; cough; pneumonia; pulmonary fibrosis
effect | Cardiological Problems |  | myocarditis; arrhythmias; cardiomyopathy; heart failure; pulmonary embolism; hypertension
effect | Neurological Problems |  | stroke; encephalopathy; neuropathy; loss of smell; anosmia; loss of taste; ageusia; Guillain-Barré syndrome; chronic headaches
effect | Psychological and Psychiatric Problems |  | anxiety; depression; PTSD; Post-Traumatic Stress Disorder; insomnia; brain fog; mental health
effect | Systemic Problems |  | fatigue; long COVID; cytokine storm; cytokine storm syndrome; sepsis; immunosuppression
effect | Gastrointestinal Problems |  | diarrhea; nausea; vomiting; abdominal pain; loss of appetite
effect | Dermatological Problems |  | rashes; COVID toes; urticaria; skin ulcers
effect | Metabolic and Endocrine Problems |  | COVID-induced diabetes; hormonal imbalances; glucose metabolism issues
effect | Hematological Problems |  | blood clots; thrombocytopenia; Disseminated Intravascular Coagulation; DIC
effect | Urinary and Renal Problems |  | acute kidney injury; urinary retention; hematuria
intervention | Pharmaceutical | Vaccines | vaccine; vaccination; mRNA vaccine; Pfizer; Moderna; AstraZeneca; Johnson & Johnson
intervention | Pharmaceutical | Antiviral Drugs | remdesivir; molnupiravir; favipiravir; antiviral therapy
intervention | Pharmaceutical | Corticosteroids | dexamethasone; steroids
intervention | Pharmaceutical | Immunomodulatory Drugs | tocilizumab; baricitinib; monoclonal antibodies
intervention | Non-Pharmaceutical | Lockdowns | lockdown; quarantine; stay-at-home order; shelter-in-place
intervention | Non-Pharmaceutical | Social Distancing | social distancing; physical distancing
intervention | Non-Pharmaceutical | Mask Wearing | mask mandate; face masks; respiratory protection
intervention | Non-Pharmaceutical | Hygiene | hand washing; sanitizers; hand hygiene
intervention | Non-Pharmaceutical | Testing and Contact Tracing | contact tracing; testing; PCR tests; antigen tests
intervention | Non-Pharmaceutical | Isolation and Quarantine | isolation; quarantine; self-isolation; home isolation
intervention | Non-Pharmaceutical | Healthcare and Hospitalization | ICU care; ventilation; oxygen therapy; critical care
"""


def builtin_entries() -> list[tuple[int, str, str, str | None, str]]:
    """The built-in entries as ``(entry_id, lexicon, category, subcategory, term)``."""
    entries = []
    for line in BUILTIN_VOCABULARIES.strip().splitlines():
        lexicon, category, subcategory, terms = (part.strip() for part in line.split("|"))
        for term in terms.split("; "):
            entries.append((len(entries), lexicon, category, subcategory or None, term))
    return entries


def builtin_lexicon(spark: SparkSession) -> DataFrame:
    """The built-in vocabularies as a (small, fixed-size) lexicon DataFrame."""
    return spark.createDataFrame(
        builtin_entries(), "entry_id bigint, lexicon string, category string, subcategory string, term string"
    )
